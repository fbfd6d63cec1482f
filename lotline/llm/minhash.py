"""Word shingling, MinHash signatures, LSH banding, and approximate and exact Jaccard checks."""

import math
from collections.abc import Callable, Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from lotline.llm.arrays import (
    as_binary,
    sizes_to_offsets,
    iter_chunks,
    concat_ranges,
    find_run_starts,
    iter_slices,
)
from lotline.llm.hashing import mix64, seeded_values, window_hashes
from lotline.llm.words import Words

# Use the longest band for which sets at the threshold collide with at least this probability.
_BAND_COLLISION_PROBABILITY = 0.2
_MAX_ROWS_PER_BAND = 16
# Small enough for a batch to stay in the CPU cache while every hash function is applied to it.
_SHINGLE_BATCH_SIZE = 2**16


class MinHasher:
    """Builds MinHash sketches to find shingle sets whose Jaccard similarity meets a threshold.

    The number of bands and the minimum signature agreement are derived from ``miss_chance``, the
    false negative probability for a pair exactly at the threshold. The defaults (0.8 and 1e-6)
    give 60 bands of 7 rows.
    """

    def __init__(
        self, shingle_words: int = 5, threshold: float = 0.8, miss_chance: float = 1e-6
    ):
        if shingle_words < 1 or not 0 < threshold < 1:
            raise ValueError(
                "Shingles need a word, and the threshold must lie between 0 and 1."
            )
        self.shingle_words = shingle_words
        self.threshold = Fraction(str(threshold))
        self.band_rows = min(
            max(int(math.log(_BAND_COLLISION_PROBABILITY, threshold)), 1),
            _MAX_ROWS_PER_BAND,
        )
        self.n_bands = math.ceil(
            math.log(0.9 * miss_chance, 1 - threshold**self.band_rows)
        )
        self.n_hashes = self.band_rows * self.n_bands
        # Hoeffding bound: limit signature check misses to the remaining 10% of miss_chance.
        slack = math.sqrt(-math.log(0.1 * miss_chance) * self.n_hashes / 2)
        self.min_agreement = threshold * self.n_hashes - slack
        coefficients = seeded_values(1, 2 * self.n_hashes).astype(np.uint32)
        self._factors = coefficients[::2] | 1
        self._addends = coefficients[1::2]

    def sketches(self, texts: DataFrame) -> DataFrame:
        """Replace ``text`` with ``n_shingles``, ``set_digest``, ``signature`` and ``bands``.

        The signature keeps one byte per MinHash value. Collisions can only add false positives.
        """

        def build_sketch(
            shingles: np.ndarray, offsets: np.ndarray
        ) -> dict[str, pa.Array]:
            minhashes = self._minima(shingles, offsets)
            row_indices = np.arange(len(offsets))
            digests = [
                xxhash.xxh3_128_digest(shingles[a:b]) for a, b in pairwise(offsets)
            ]
            return {
                "n_shingles": pa.array(np.diff(offsets)),
                "set_digest": pa.array(digests, pa.binary()),
                "signature": as_binary(
                    minhashes.astype(np.uint8), row_indices * self.n_hashes
                ),
                "bands": pa.ListArray.from_arrays(
                    row_indices * self.n_bands, self._bands(minhashes)
                ),
            }

        fields_ddl = (
            "n_shingles long, set_digest binary, signature binary, bands array<long>"
        )
        return self._from_sets(texts, build_sketch, fields_ddl)

    def sets(self, texts: DataFrame) -> DataFrame:
        """Replace ``text`` with ``shingles``: its sorted, distinct 64-bit shingle hashes as bytes."""
        return self._from_sets(
            texts, lambda *args: {"shingles": as_binary(*args)}, "shingles binary"
        )

    def bands(self, texts: pa.Array) -> np.ndarray:
        """Compute the same band keys as ``sketches`` within a task, as a flat array."""
        return self._bands(self._minima(*self._shingles(texts)))

    def signature_matrix(self, signatures: pa.Array) -> np.ndarray:
        """Convert a column of signatures to a matrix with one row per signature."""
        buffer = b"".join(signatures.to_numpy(zero_copy_only=False))
        return np.frombuffer(buffer, np.uint8).reshape(-1, self.n_hashes)

    def agree(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair of signatures matches in at least ``min_agreement`` positions."""
        return np.count_nonzero(left == right, axis=-1) >= self.min_agreement

    def are_similar(self, left: bytes, right: bytes) -> bool:
        """Return whether the exact Jaccard similarity of two shingle sets meets the threshold."""
        merged = np.sort(np.frombuffer(left + right, np.uint64))
        n_shared = int(np.count_nonzero(merged[1:] == merged[:-1]))
        return n_shared >= self.threshold * (len(merged) - n_shared)

    def _from_sets(
        self, texts: DataFrame, build_columns: Callable[..., dict], fields_ddl: str
    ) -> DataFrame:
        def process_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk_slice in iter_chunks(batch["text"]):
                    chunk = batch[chunk_slice]
                    for name, column in build_columns(
                        *self._shingles(chunk["text"])
                    ).items():
                        chunk = chunk.append_column(name, column)
                    yield chunk.drop_columns("text")

        return texts.mapInArrow(
            process_batches, f"{texts.drop('text').schema.toDDL()}, {fields_ddl}"
        )

    def _shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of each text's sorted, distinct shingles, and per-text offsets."""
        words = Words.of(pc.ascii_lower(texts))
        padding = self.shingle_words - 1
        n_words = np.diff(words.bounds)
        # Zero-pad each text so that one with too few words still produces a single shingle.
        padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], padding), 0)
        starts = words.bounds[:-1] + padding * np.arange(len(texts))
        counts = np.maximum(n_words - padding, np.minimum(n_words, 1))
        shingles = window_hashes(padded, self.shingle_words)[
            concat_ranges(starts, counts)
        ]
        offsets = sizes_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_first = np.zeros(len(shingles), bool)
        is_first[find_run_starts(shingles)] = is_first[offsets[:-1][counts > 0]] = True
        return shingles[is_first], sizes_to_offsets(is_first)[offsets]

    def _minima(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each set's minimum under each multiply-add hash, or zeros for an empty set."""
        sizes = np.diff(offsets)
        values = shingles.astype(np.uint32)
        non_empty = np.flatnonzero(sizes)
        minhashes = np.zeros((len(sizes), self.n_hashes), np.uint32)
        for batch_slice in iter_slices(sizes[non_empty], _SHINGLE_BATCH_SIZE):
            set_indices = non_empty[batch_slice]
            batch = values[offsets[set_indices[0]] : offsets[set_indices[-1] + 1]]
            starts = offsets[set_indices] - offsets[set_indices[0]]
            hashed = np.empty_like(batch)
            batch_mins = np.empty((self.n_hashes, len(set_indices)), np.uint32)
            for factor, addend, row in zip(
                self._factors, self._addends, batch_mins, strict=True
            ):
                np.multiply(batch, factor, out=hashed)
                hashed += addend
                np.minimum.reduceat(hashed, starts, out=row)
            minhashes[set_indices] = batch_mins.T
        return minhashes

    def _bands(self, minhashes: np.ndarray) -> np.ndarray:
        """Hash each band's index and MinHash values into one bucket key per set and band."""
        keys = seeded_values(0, self.n_bands)
        for row in range(self.band_rows):
            keys = mix64(keys + minhashes[:, row :: self.band_rows])
        return keys.reshape(-1).view(np.int64)
