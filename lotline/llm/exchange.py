"""Shuffle large numbers of small records as compressed blocks.

One Spark row per word would be several times the size of the corpus. Instead, each task packs
its NumPy records into one row per destination address. With more buckets than ``fan_out``,
blocks would shrink to single records, so the shuffle then runs in multiple rounds, each of which
narrows the bucket range.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from lotline.llm.arrays import find_run_starts

BLOCK_SCHEMA = "address long, block binary"


@dataclass(frozen=True)
class ExchangeConfig:
    """Shuffle sizing: records held in memory per task and destination addresses per task."""

    bucket_records: int = 2**20
    fan_out: int = 2**11


class Exchange:
    """Shuffles records of a single ``dtype``, grouping them by their ``bucket`` field.

    ``n_records`` may be an estimate; it only determines the number of buckets.
    """

    def __init__(self, fields: dict[str, type], n_records: int, config: ExchangeConfig):
        self.dtype = np.dtype([("bucket", np.uint32), *fields.items()])
        self.n_buckets = max(math.ceil(n_records / config.bucket_records), 1)
        self._spans = [1]
        while self._spans[0] * config.fan_out < self.n_buckets:
            self._spans.insert(0, self._spans[0] * config.fan_out)

    def send(self, route: np.ndarray, **fields: np.ndarray) -> pa.Table:
        """Pack records into ``BLOCK_SCHEMA`` rows. Equal ``route`` hashes share a bucket."""
        records = np.empty(len(route), self.dtype)
        records["bucket"] = route % self.n_buckets
        for name, values in fields.items():
            records[name] = values
        return self._pack(records, self._spans[0], lane=int(route.sum()))

    def deliver(
        self, blocks: DataFrame, reducer: Callable[[np.ndarray], pa.Table], schema: str
    ) -> DataFrame:
        """Shuffle the blocks and apply ``reducer`` to each bucket's unordered records."""

        def make_repacker(span: int) -> Callable:
            return lambda key, table: self._pack(
                self._unpack(table), span, lane=key[0].as_py()
            )

        for span in self._spans[1:]:
            blocks = blocks.groupBy("address").applyInArrow(
                make_repacker(span), BLOCK_SCHEMA
            )
        return blocks.groupBy("address").applyInArrow(
            lambda t: reducer(self._unpack(t)), schema
        )

    def _pack(self, records: np.ndarray, span: int, lane: int) -> pa.Table:
        """Build one block per range of ``span`` buckets; ``lane`` picks its address within it."""
        records = records.take(np.argsort(records["bucket"], kind="stable"))
        starts = find_run_starts(records["bucket"] // span)
        compressor = zstandard.ZstdCompressor(level=1)
        # Transpose into byte planes so that the high bytes of ids and positions compress well.
        matrix = records.view(np.uint8).reshape(-1, self.dtype.itemsize)
        blocks = [
            compressor.compress(part.T.tobytes())
            for part in np.split(matrix, starts)[1:]
        ]
        addresses = (
            records["bucket"][starts].astype(np.int64) // span * span + lane % span
        )
        return pa.table({"address": addresses, "block": pa.array(blocks, pa.binary())})

    def _unpack(self, table: pa.Table) -> np.ndarray:
        decompress = zstandard.ZstdDecompressor().decompress
        record_size = self.dtype.itemsize
        byte_planes = [
            np.frombuffer(decompress(block), np.uint8).reshape(record_size, -1)
            for block in table["block"].to_numpy()
        ]
        return np.frombuffer(np.hstack(byte_planes).T.tobytes(), self.dtype)
