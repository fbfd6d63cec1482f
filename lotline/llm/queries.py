"""Jobs that run each corpus operator on a source folder's ``documents`` and ``labels`` tables.

The jobs report on every document. Large outputs, such as cleaned text or token ids, are returned
as digests that can be used to compare runs.
"""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    regexp_extract_all,
    sha2,
    transform,
)

from lotline.llm.corpus import read_documents, read_labels
from lotline.llm.exact_dedup import mark_exact_duplicates
from lotline.llm.frames import text_or_empty
from lotline.llm.minhash import MinHasher
from lotline.llm.mixing import compute_damped_weights, mix_sources
from lotline.llm.near_dedup import mark_near_duplicates
from lotline.llm.packing import split_into_pieces, pack_best_fit
from lotline.llm.personal_data import BASE_RECOGNIZERS, find_personal_data
from lotline.llm.quality import QualityRules
from lotline.llm.secret_scan import KNOWN_SECRET_PATTERNS, find_secrets
from lotline.llm.substring_dedup import remove_repeated_passages
from lotline.llm.text_measures import WORD_PATTERN, with_text_metrics
from lotline.llm.token_shards import ShardFormat, write_token_shards
from lotline.llm.tokens import tokenize
from lotline.llm.toxicity import ToxicityModel
from lotline.workspace import new_folder, stage

TOKENIZER = "byte_bpe_50k.json"
# Token id of <|endoftext|> in this tokenizer's vocabulary.
END_OF_TEXT = 50256
SEQUENCE_TOKENS = 1024


def exact_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Report the retained id and the size of each document's exact-duplicate group."""
    docs = read_documents(spark, source).withColumn(
        "text_sha256", sha2(text_or_empty(), 256)
    )
    marked = mark_exact_duplicates(docs)
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_duplicates(
    spark: SparkSession, source: str, shingle_words: int = 2
) -> DataFrame:
    """Cluster documents that share 80% of their shingles and keep the first in each cluster."""
    marked = mark_near_duplicates(
        read_documents(spark, source), MinHasher(shingle_words)
    )
    return marked.select("doc_id", "n_shingles", "component_id", "kept")


def repeated_passages(spark: SparkSession, source: str, window: int = 20) -> DataFrame:
    """Report the number of duplicate words removed per document and a digest of the rest."""
    deduped = remove_repeated_passages(read_documents(spark, source), window)
    return deduped.withColumn(
        "words", regexp_extract_all("text", lit(WORD_PATTERN), 0)
    ).select(
        "doc_id",
        (F.size("words") + col("n_removed")).alias("n_words"),
        "n_removed",
        sha2(concat_ws(" ", "words"), 256).alias("kept_sha256"),
    )


def secret_spans(spark: SparkSession, source: str) -> DataFrame:
    """Count and locate the secrets in each document."""
    return _build_span_report(
        find_secrets(read_documents(spark, source)), list(KNOWN_SECRET_PATTERNS)
    )


def personal_data_spans(spark: SparkSession, source: str) -> DataFrame:
    """Count and locate the personal data (PII) in each document."""
    kinds = [recognizer.kind for recognizer in BASE_RECOGNIZERS]
    return _build_span_report(find_personal_data(read_documents(spark, source)), kinds)


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Compute text metrics for each document and apply quality rules calibrated per language."""
    docs = read_documents(spark, source).select("doc_id", "lang", "text")
    metrics = stage(with_text_metrics(docs).drop("text"), "text_measures")
    rules = QualityRules.calibrate(metrics, read_labels(spark, source))
    return rules.judge(metrics).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "severity", "leniency"),
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document for toxicity, holding a quarter out of training for evaluation."""
    is_holdout = crc32(col("doc_id").cast("string")) % 4 == 2
    docs = read_documents(spark, source)
    labels = read_labels(spark, source)
    model = ToxicityModel.fit(docs.filter(~is_holdout), labels.filter(~is_holdout))
    return model.score(docs).select(
        "doc_id", is_holdout.alias("held_out"), "score", "predicted"
    )


def source_mixture(spark: SparkSession, source: str) -> DataFrame:
    """Assign each document a position in a mixed stream that downweights the largest sources."""
    sizes = read_documents(spark, source).select(
        "doc_id", "source", length("text").alias("size")
    )
    docs, size = stage(sizes, "sizes"), col("size")
    return mix_sources(docs, compute_damped_weights(docs, size=size), size=size).drop(
        "epoch"
    )


def packed_pieces(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the documents into 1,024-token sequences and return the position of each piece."""
    pieces = tokenize_into_pieces(read_documents(spark, source), tokenizer_dir)
    return pack_best_fit(pieces.drop("ids"), SEQUENCE_TOKENS)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None, eos_id: int = 2
) -> DataFrame:
    """Tokenize ``docs`` into pieces that fit a sequence, with 32-bit token ids and a checksum."""
    tokenized = tokenize(
        docs.select("doc_id", "text"), _get_tokenizer_path(tokenizer_dir), eos_id
    )
    checksum = crc32("ids").alias("ids_crc32")
    pieces = split_into_pieces(tokenized, SEQUENCE_TOKENS)
    return pieces.select("doc_id", "piece", "start", "length", checksum, "ids")


def training_shards(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents' token ids as shuffled binary shards and return the shard index."""
    return write_token_shards(
        read_documents(spark, source),
        destination or new_folder(spark, "shards"),
        _get_tokenizer_path(tokenizer_dir),
        ShardFormat(END_OF_TEXT),
    )


def _get_tokenizer_path(tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)


def _build_span_report(detections: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Report each document's span count per base kind, base span digest, and serialized spans."""

    def filter_spans(kinds: Sequence[str]) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return array_join(formatted, ",")

    return detections.select(
        "doc_id",
        *(
            F.size(filter_spans([kind])).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(serialize_spans(filter_spans(base_kinds)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )
