"""Sample weights that make a group of near duplicates of any size count as about one example.

Weights depend only on the text, so they preserve the label distribution conditional on the text.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode

from lotline.llm.minhash import MinHasher

# 17 bands of one MinHash value each. Texts matching on a quarter of them are near duplicates.
_HASHER = MinHasher(threshold=0.25, miss_chance=0.01)
_AGREEING_BANDS = 4


@dataclass(frozen=True)
class CopyWeights:
    """MinHash ``bands`` shared by multiple examples, and the example ``counts`` per band."""

    bands: pa.Array
    counts: np.ndarray

    @classmethod
    def among(cls, examples: DataFrame) -> "CopyWeights":
        """Count shared bands in a bounded-size sample with ``doc_id`` and ``text`` columns."""
        bands_df = _HASHER.sketches(examples).select(explode("bands").alias("band"))
        shared_bands = bands_df.groupBy("band").count().filter("count > 1").toArrow()
        return cls(
            shared_bands["band"].combine_chunks(), shared_bands["count"].to_numpy()
        )

    def of(self, texts: pa.Array) -> np.ndarray:
        """Return each text's inverse near-duplicate count in the sample, or 1 if it has none."""
        indices = pc.index_in(_HASHER.bands(texts), self.bands).fill_null(-1).to_numpy()
        counts = np.append(self.counts, 1)[indices].reshape(len(texts), _HASHER.n_bands)
        return 1 / np.sort(counts)[:, -_AGREEING_BANDS]
