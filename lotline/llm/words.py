"""The words of a batch of texts inside a task."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from lotline.llm.arrays import sizes_to_offsets


@dataclass(frozen=True)
class Words:
    """The words of several texts: text ``i`` has ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split at ASCII white space."""
        parts = pc.ascii_split_whitespace(texts)
        is_word = pc.binary_length(parts.values).to_numpy() > 0
        encoded = parts.values.dictionary_encode()
        bounds = sizes_to_offsets(is_word)[parts.offsets.to_numpy()]
        return cls(encoded.dictionary, encoded.indices.to_numpy()[is_word], bounds)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word, in order."""
        spellings = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        distinct = np.fromiter(
            map(xxhash.xxh3_64_intdigest, spellings), np.uint64, len(spellings)
        )
        return distinct[self.codes]
