"""Write token ids to binary shard files in training order.

Documents are shuffled, concatenated into one stream and split into fixed-length sequences. A keyed
permutation assigns each sequence a slot in the training order, and each slot range maps to one
partition and one file. Slot ``s`` is record ``s % shard_sequences`` of shard
``s // shard_sequences``, so a trainer can read sequentially and resume with a single seek.
"""

import json
import math
import re
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from urllib.parse import quote
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline

from lotline import filesystem
from lotline.llm.arrays import sizes_to_offsets
from lotline.llm.feistel import permute
from lotline.llm.frames import document_id
from lotline.llm.scratch import lean_settings, materialize
from lotline.llm.skew import RANGE_BUCKET, compute_bucket_starts, with_bucket_offsets
from lotline.llm.tokens import split_token_ids, tokenize
from lotline.operators.lookup import Lookup

_MANIFEST = "manifest.json"
_INDEX_SCHEMA = (
    "slot long, sequence_id long, shard long, byte_offset long, n_tokens long, ids_crc32 long, "
    "doc_ids array<long>, offsets array<long>"
)


@dataclass(frozen=True)
class ShardFormat:
    """Shard file layout. ``end_id`` terminates each document and pads the last sequence."""

    end_id: int
    sequence_length: int = 2048
    shard_sequences: int = 8192
    id_bytes: int = 2

    @property
    def stride(self) -> int:
        """Size of one sequence in bytes."""
        return self.sequence_length * self.id_bytes


def write_token_shards(
    docs: DataFrame,
    destination: str,
    tokenizer_file: str,
    layout: ShardFormat,
    key: int = 0,
    waves: int = 4,
) -> DataFrame:
    """Write the shards, an ``index`` table and finally a manifest to a new directory.

    Returns the index, with one row per ``slot``: its ``sequence_id`` in the stream, its ``shard``
    and ``byte_offset``, its ``n_tokens`` before padding, the ``ids_crc32`` checksum of its record,
    and the ``doc_ids`` and ``offsets`` of the documents it contains.

    All rows are written, including duplicates and rows with a null id or empty text; ties on id
    are broken by content. The output depends on ``key`` but not on the cluster. Empty input
    produces a manifest and no shards. Each task holds one shard in memory. Shards are written in
    sequential ``waves``, so only one wave's shuffle data is on disk at a time.
    """
    spark = docs.sparkSession
    output_dir = filesystem.qualify_path(spark, destination)
    if filesystem.exists(spark, output_dir):
        raise FileExistsError(f"Shards need a new folder, and {output_dir} exists.")
    texts = docs.select(document_id().alias("doc_id"), "text")
    tokens = tokenize(
        texts, tokenizer_file, layout.end_id, layout.id_bytes, plain_text=True
    )
    size = col("n_tokens")
    shuffled = with_bucket_offsets(
        tokens.drop("text"), [], size, ["doc_id", "ids"], key
    )
    stream = materialize(shuffled, "token_stream")
    n_tokens = stream.agg(F.sum(size)).first()[0] or 0
    writer = _ShardWriter(
        output_dir, layout, key, -(-n_tokens // layout.sequence_length)
    )

    bucket_starts = Lookup(compute_bucket_starts(stream, [], size), [RANGE_BUCKET])
    fragments = _split_into_fragments(
        bucket_starts.attach(stream), layout.sequence_length
    )
    shards = range(math.ceil(writer.n_sequences / layout.shard_sequences))
    shards_per_wave = max(math.ceil(len(shards) / waves), 1)
    with lean_settings(spark):
        for first_shard in shards[::shards_per_wave] or [0]:
            index = writer.write(
                fragments, shards[first_shard : first_shard + shards_per_wave]
            )
            index.write.parquet(f"{output_dir}/index", mode="append")
    meta = {"key": key, "n_sequences": writer.n_sequences, "n_tokens": n_tokens}
    _publish(
        f"{output_dir}/{_MANIFEST}",
        json.dumps({"format": asdict(layout), **meta}).encode(),
    )
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{output_dir}/index")


def read_sequences(shard_dir: str, from_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order from an absolute path or URI, without using Spark."""
    fs, path = _resolve_filesystem(shard_dir)
    with fs.open_input_stream(f"{path}/{_MANIFEST}") as file:
        manifest = json.loads(file.read())
    layout = ShardFormat(**manifest["format"])
    slot = from_slot
    while slot < manifest["n_sequences"]:
        shard, record = divmod(slot, layout.shard_sequences)
        with fs.open_input_file(f"{path}/{_shard_name(shard)}") as file:
            file.seek(record * layout.stride)
            while ids := file.read(layout.stride):
                yield np.frombuffer(ids, f"<u{layout.id_bytes}")
        slot = (shard + 1) * layout.shard_sequences


def _split_into_fragments(stream: DataFrame, sequence_length: int) -> DataFrame:
    """Split each document at sequence boundaries, returning one row per fragment."""
    start = col("_start") + col("offset")
    fragments = split_token_ids(
        sequence_length - start % sequence_length, sequence_length
    )
    return stream.select("doc_id", start.alias("at"), inline(fragments)).selectExpr(
        f"(at + start) div {sequence_length} AS sequence_id",
        f"(at + start) % {sequence_length} AS offset",
        "doc_id",
        "length",
        "ids",
    )


@dataclass(frozen=True)
class _ShardWriter:
    folder: str
    layout: ShardFormat
    key: int
    n_sequences: int

    def write(self, fragments: DataFrame, shards: range) -> DataFrame:
        """Return the index for ``shards``. Evaluating it writes the files as a side effect."""
        shard_size = self.layout.shard_sequences

        def assign_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                slots = permute(
                    batch["sequence_id"].to_numpy(), self.n_sequences, self.key
                )
                in_range = (slots >= shards.start * shard_size) & (
                    slots < shards.stop * shard_size
                )
                yield batch.append_column("slot", pa.array(slots)).filter(in_range)

        with_slots = fragments.mapInArrow(
            assign_slots, f"{fragments.schema.toDDL()}, slot long"
        )
        # Slots are contiguous, so the range partition bounds are known without sampling.
        partition_id = expr(f"int(slot div {shard_size} - {shards.start})")
        partitioned = with_slots.repartitionById(max(len(shards), 1), partition_id)
        return partitioned.mapInArrow(
            lambda batches: self._write_shard(batches), _INDEX_SCHEMA
        )

    def _write_shard(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        layout, meta_batches = self.layout, []
        shape = (layout.shard_sequences, layout.sequence_length)
        records = np.full(shape, layout.end_id, f"<u{layout.id_bytes}")
        for batch in batches:
            columns = (
                batch[x].to_numpy(zero_copy_only=False)
                for x in ("slot", "offset", "ids")
            )
            for slot, offset, content in zip(*columns, strict=True):
                ids = np.frombuffer(content, records.dtype)
                records[slot % layout.shard_sequences, offset : offset + len(ids)] = ids
            # take() makes a copy, which lets the batch's ids buffer be freed.
            meta_batches.append(batch.drop_columns("ids").take(np.arange(len(batch))))
        if not meta_batches:
            return
        meta = pa.concat_batches(meta_batches).sort_by(
            [("slot", "ascending"), ("offset", "ascending")]
        )
        slots, counts = np.unique(meta["slot"].to_numpy(), return_counts=True)
        (shards, rows), bounds = np.divmod(
            slots, layout.shard_sequences
        ), sizes_to_offsets(counts)
        _publish(f"{self.folder}/{_shard_name(shards[0])}", records[: len(slots)].data)
        yield pa.record_batch(
            {
                "slot": slots,
                "sequence_id": meta["sequence_id"].take(bounds[:-1]),
                "shard": shards,
                "byte_offset": rows * layout.stride,
                "n_tokens": np.add.reduceat(meta["length"].to_numpy(), bounds[:-1]),
                "ids_crc32": [crc32(records[row]) for row in rows],
                "doc_ids": pa.ListArray.from_arrays(bounds, meta["doc_id"]),
                "offsets": pa.ListArray.from_arrays(bounds, meta["offset"]),
            }
        )


def _shard_name(shard: int) -> str:
    return f"shard-{shard:08d}.bin"


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style path to an Arrow filesystem and a path within it."""
    uri = re.sub("^s3a:", "s3:", quote(path, safe="/:@"))
    return FileSystem.from_uri(path if path.startswith("/") else uri)


def _publish(path: str, content: bytes | memoryview) -> None:
    """Write a file atomically. Retries are idempotent because they write the same bytes."""
    fs, final_path = _resolve_filesystem(path)
    temp_path = f"{final_path}.{uuid.uuid4().hex}.draft"
    fs.create_dir(final_path.rpartition("/")[0])
    with fs.open_output_stream(temp_path) as file:
        file.write(content)
    fs.move(temp_path, final_path)
