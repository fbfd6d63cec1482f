"""Toxicity classifier trained with positive-unlabelled (PU) learning.

No document is treated as a known negative. Terms that are far more frequent in the positives
(confirmed toxic documents) than in the whole corpus become features, and ``pu_learning`` fits
their weights. Duplicates of a positive count as one document; otherwise its ordinary words would
all look toxic. Scoring is a single pass with no shuffle and reads only the text.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, bool_or, col, desc, xxhash64

from lotline.llm.arrays import sizes_to_offsets, iter_chunks
from lotline.llm.copy_weights import CopyWeights
from lotline.llm.frames import PassthroughColumns, valid_utf8_text, document_id
from lotline.llm.pu_learning import SparseRows, fit_non_negative_risk, sigmoid
from lotline.llm.scratch import lean_settings, materialize
from lotline.llm.terms import TermCounts
from lotline.operators.lookup import Lookup

# Feature selection: the cap on a term's count per document, and its minimum document frequency.
_USES_PER_DOCUMENT, _LEAST_DOCUMENTS = 3, 3
# Minimum estimated fraction of a term's occurrences that fall in toxic documents.
_MIN_PRECISION = 0.4
_TYPICAL_WORDS, _FEWEST_WORDS = 300, 30
# Sentinel term, counted at the cap in every text, that tracks the total weight of the texts.
_ALL_TEXTS_TERM = ""


@dataclass(frozen=True)
class TrainingConfig:
    """Training limits, which bound how much data a single machine must hold in memory.

    Weights are fitted on at most ``max_positives`` positive and ``max_unlabelled`` unlabelled
    documents, sampled by id hash. The ``max_candidates`` most frequent terms in the positives are
    counted across the corpus, and at most ``max_terms`` of them become features.
    """

    max_positives: int = 10_000
    max_unlabelled: int = 40_000
    max_candidates: int = 100_000
    max_terms: int = 2_000
    penalty: float = 0.003


@dataclass(frozen=True)
class ToxicityModel:
    """Linear classifier whose ``weights`` hold one coefficient per term, then the intercept."""

    terms: Sequence[str]
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        prior: float | None = None,
        training: TrainingConfig = TrainingConfig(),
    ) -> "ToxicityModel":
        """Fit with the ``docs`` labelled ``toxic`` = 1 as positives and all docs as unlabelled.

        ``labels`` is joined on ``doc_id``. ``prior`` is the toxic fraction of the corpus. It
        defaults to the toxic fraction of the labels, which is the only use of 0 labels; if there
        are none, it defaults to the fraction of documents labelled toxic. Null labels are ignored,
        and conflicting labels resolve to 1. Rows that share an id are sampled as one document, and
        rows with a null id contribute only to corpus counts. If no documents or all documents are
        positive, every text scores 0.
        """
        if prior is not None and not 0 < prior < 1:
            raise ValueError(f"The prior must lie between 0 and 1, not {prior}.")
        texts = docs.select(
            document_id().alias("doc_id"), valid_utf8_text().alias("text")
        )
        ids = materialize(_labelled_ids(texts, labels), "toxic_labels")
        n_docs, n_toxic, n_labelled = ids.selectExpr(
            "count(*)", "count_if(is_toxic)", "count(is_toxic)"
        ).first()
        if not 0 < n_toxic < n_docs:
            return cls([], np.array([-np.inf]))
        prior = prior or n_toxic / (n_labelled if n_labelled > n_toxic else n_docs)

        sampled = _sample_texts(
            texts, ids.filter("is_toxic"), n_toxic, training.max_positives
        )
        positives = materialize(sampled, "toxic_examples")
        unlabelled = _sample_texts(texts, ids, n_docs, training.max_unlabelled)
        with lean_settings(docs.sparkSession):
            copy_weights = CopyWeights.among(positives)
            terms = _select_discriminative_terms(
                positives, texts, copy_weights, prior, training
            )
            examples = [
                _collect_features(x, terms, copy_weights)
                for x in (positives, unlabelled)
            ]
        return cls(
            terms, fit_non_negative_risk(*examples, len(terms), prior, training.penalty)
        )

    def score(self, docs: DataFrame, threshold: float = 0.3) -> DataFrame:
        """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least ``threshold``).

        Rows are scored independently. An empty text gets the lowest possible score.
        """
        terms, weights = list(self.terms), self.weights

        @arrow_udf("double")
        def predict_proba(texts: pa.Array) -> pa.Array:
            margins = [
                _extract_features(texts[chunk], terms).margins(weights)
                for chunk in iter_chunks(texts)
            ]
            return pa.array(sigmoid(np.concatenate([[], *margins])))

        passthrough = PassthroughColumns(docs, score=predict_proba(valid_utf8_text()))
        scored = passthrough.rows.withColumn(
            "predicted", (col("score") >= threshold).cast("int")
        )
        return passthrough.restore(scored, "score", "predicted")

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.3) -> DataFrame:
        """Return the rows that score below ``threshold``, unchanged."""
        passthrough = PassthroughColumns(docs, text=col("text"))
        return passthrough.restore(
            self.score(passthrough.rows, threshold).filter("predicted = 0")
        )


def _labelled_ids(texts: DataFrame, labels: DataFrame) -> DataFrame:
    is_toxic = bool_or(col("toxic").cast("int") == 1).alias("is_toxic")
    doc_labels = labels.groupBy(document_id().alias("doc_id")).agg(is_toxic)
    return texts.select("doc_id").dropna().distinct().join(doc_labels, "doc_id", "left")


def _sample_texts(texts: DataFrame, ids: DataFrame, n_ids: int, size: int) -> DataFrame:
    """Return the texts of the ``size`` ids with the lowest hashes, prefiltering before the sort."""
    id_hash = xxhash64("doc_id")
    candidates = ids.filter(id_hash / 2.0**64 + 0.5 <= (2 * size + 50) / n_ids)
    sampled_ids = Lookup(
        candidates.select("doc_id").orderBy(id_hash).limit(size), ["doc_id"]
    )
    return (
        sampled_ids.attach(texts, "semi")
        .groupBy("doc_id")
        .agg(F.max("text").alias("text"))
    )


def _select_discriminative_terms(
    positives: DataFrame,
    texts: DataFrame,
    copy_weights: CopyWeights,
    prior: float,
    training: TrainingConfig,
) -> list[str]:
    """Select terms that are strongly and significantly overrepresented in the positives.

    With n candidates, the likelihood-ratio statistic reaches about 2 ln n by chance alone.
    """
    frequent = _count_terms(positives, copy_weights).filter(
        col("documents") >= _LEAST_DOCUMENTS
    )
    top_terms = frequent.orderBy(desc("uses"), "term").limit(training.max_candidates)
    candidates = top_terms.toArrow()
    vocabulary = candidates["term"].combine_chunks()
    observed = candidates["uses"].to_numpy()
    corpus_counts = _count_terms(texts, copy_weights, vocabulary).toArrow()
    totals = (
        corpus_counts["uses"]
        .take(pc.index_in(vocabulary, corpus_counts["term"]))
        .to_numpy()
    )
    # No term is more frequent than _ALL_TEXTS_TERM, so it sorts first.
    expected = totals * (observed[:1] / totals[:1])
    lr_statistic = 2 * (observed * np.log(observed / expected) - (observed - expected))
    precision = prior * (observed / positives.count()) / (totals / texts.count())
    is_significant = (observed > expected) & (
        lr_statistic >= 2 * np.log1p(len(vocabulary))
    )
    eligible = np.flatnonzero(is_significant & (precision > _MIN_PRECISION))
    selected = eligible[
        np.argsort(-lr_statistic[eligible], kind="stable")[: training.max_terms]
    ]
    return vocabulary.take(selected).to_pylist()


def _count_terms(
    texts: DataFrame, copy_weights: CopyWeights, vocabulary: pa.Array | None = None
) -> DataFrame:
    """Compute weighted ``uses`` and ``documents`` per term, limited to ``vocabulary`` if given."""

    def count_chunk(chunk: pa.Array) -> tuple[pa.Array, np.ndarray]:
        term_counts = TermCounts.of(chunk, vocabulary)
        weights = copy_weights.of(chunk)
        doc_freq = weights[term_counts.texts]
        term_freq = doc_freq * np.minimum(term_counts.counts, _USES_PER_DOCUMENT)
        sums = [
            np.bincount(term_counts.terms, x, len(term_counts.vocabulary))
            for x in (term_freq, doc_freq)
        ]
        sentinel_counts = weights.sum() * np.array([_USES_PER_DOCUMENT, 1])
        return term_counts.vocabulary, np.column_stack([sentinel_counts, sums])

    def to_record_batch(batch_terms: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
        terms = pa.concat_arrays([pa.array([_ALL_TEXTS_TERM]), batch_terms])
        table = pa.record_batch([terms, *counts], ["term", "uses", "documents"])
        return table.filter(counts[0] > 0)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch["text"][chunk]
            for batch in batches
            for chunk in iter_chunks(batch["text"])
        )
        if vocabulary is None:
            yield from (to_record_batch(*count_chunk(chunk)) for chunk in chunks)
        else:
            total = sum(
                (count_chunk(chunk)[1] for chunk in chunks),
                np.zeros((2, len(vocabulary) + 1)),
            )
            yield to_record_batch(vocabulary, total)

    partials = texts.select("text").mapInArrow(
        count_partition, "term string, uses double, documents double"
    )
    # Round to mask floating-point differences caused by the order partial sums are merged in.
    totals = (F.round(F.sum(x), 4).alias(x) for x in ("uses", "documents"))
    return partials.groupBy("term").agg(*totals)


def _extract_features(texts: pa.Array, terms: Sequence[str]) -> SparseRows:
    """Compute log-scaled term counts, length-normalized since long texts match more by chance."""
    term_counts = TermCounts.of(texts, pa.array(terms, pa.string()))
    scale = np.sqrt(_TYPICAL_WORDS / (term_counts.n_words + _FEWEST_WORDS))
    values = np.log1p(term_counts.counts * scale[term_counts.texts])
    return SparseRows(len(texts), term_counts.texts, term_counts.terms, values)


def _collect_features(
    sample: DataFrame, terms: Sequence[str], copy_weights: CopyWeights
) -> SparseRows:
    """Collect a bounded sample's features to the driver. The texts stay on the executors."""

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch["text"]):
                matrix = _extract_features(batch["text"][chunk], terms)
                offsets = sizes_to_offsets(
                    np.bincount(matrix.rows, minlength=matrix.n_rows)
                )
                columns = (matrix.features, matrix.values)
                lists = (
                    pa.ListArray.from_arrays(offsets, column) for column in columns
                )
                arrays = [
                    batch["doc_id"][chunk],
                    copy_weights.of(batch["text"][chunk]),
                    *lists,
                ]
                yield pa.record_batch(arrays, ["id", "weight", "features", "values"])

    schema = "id long, weight double, features array<long>, values array<double>"
    table = sample.mapInArrow(featurize, schema).toArrow().sort_by("id")
    features, values = (table[name].combine_chunks() for name in ("features", "values"))
    columns = (features.value_parent_indices(), features.flatten(), values.flatten())
    return SparseRows(len(table), *(x.to_numpy() for x in (*columns, table["weight"])))
