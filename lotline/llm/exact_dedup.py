"""Exact deduplication by progressive refinement, using only DataFrame functions.

Texts are grouped by length, texts of equal length by a prefix hash, and texts that match on both
by the SHA-256 of the full text. Each level uses partial aggregation before the shuffle, so even
a text with a billion duplicates shuffles only one row per task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    octet_length,
    pmod,
    sha2,
    shiftright,
    substring,
    unhex,
    when,
    xxhash64,
)

from lotline.llm.frames import PassthroughColumns, document_id, text_or_empty
from lotline.operators.changes import get_latest_records
from lotline.operators.lookup import Lookup
from lotline.workspace import stage

# Number of 64-bit words in the candidate bitmap, which caps the broadcast at about 40 MB.
_BITMAP_WORDS = 2**20


def mark_exact_duplicates(docs: DataFrame, prefix_chars: int = 64) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept``, marking the largest id per text as kept.

    Texts are compared without normalization, and null equals empty. Null ids rank lowest.
    Duplicate rows each count towards ``group_size`` and get the same result. ``prefix_chars``
    only affects how many texts need a full hash.
    """
    passthrough = PassthroughColumns(docs, doc_id=document_id(), text=text_or_empty())
    hashed_df = _with_full_hash(passthrough.rows, prefix_chars)
    groups_df = (
        hashed_df.filter("survives")
        .groupBy("full_hash")
        .agg(F.max("doc_id").alias("keep_id"), count("*").alias("group_size"))
        .filter("group_size > 1")
    )
    keep_id = coalesce("keep_id", "doc_id")
    output_cols = {
        "keep_id": keep_id,
        "group_size": coalesce("group_size", lit(1)),
        "kept": col("doc_id").eqNullSafe(keep_id),
    }
    marked_df = (
        Lookup(groups_df, ["full_hash"]).attach(hashed_df).withColumns(output_cols)
    )
    return passthrough.restore(marked_df, *output_cols)


def drop_exact_duplicates(docs: DataFrame, prefix_chars: int = 64) -> DataFrame:
    """Deduplicate by text, keeping exactly one row with the largest id per distinct text.

    Only candidate duplicates are shuffled.
    """
    passthrough = PassthroughColumns(docs, doc_id=document_id(), text=text_or_empty())
    hashed_df = _with_full_hash(passthrough.rows, prefix_chars).drop("text")
    deduped_df = get_latest_records(
        hashed_df.filter("survives"), ["full_hash"], ["doc_id"]
    )
    return passthrough.restore(hashed_df.filter("NOT survives").unionByName(deduped_df))


def _with_full_hash(df: DataFrame, prefix_chars: int) -> DataFrame:
    """Flag candidate duplicates by length and prefix in ``survives`` and add their ``full_hash``.

    Rows are checked against a broadcast bitmap to avoid shuffling text. A false positive from a
    bit collision costs an unnecessary hash but does not affect the result.
    """
    length = octet_length("text").alias("length")
    fingerprint = xxhash64(length, substring("text", 1, prefix_chars)).alias("outline")
    fingerprints_df = stage(df.select(length, fingerprint), "outlines")
    length_lookup = Lookup(_find_duplicate_keys(fingerprints_df, "length"), ["length"])
    candidates_df = _find_duplicate_keys(
        length_lookup.attach(fingerprints_df, "semi"), "outline"
    )

    word_index = pmod(shiftright("outline", 6), lit(_BITMAP_WORDS)).alias("word")
    mask = expr("shiftleft(1L, int(outline & 63))")
    bitmap = stage(
        candidates_df.groupBy(word_index).agg(bit_or(mask).alias("bits")), "surviving"
    )
    return (
        df.select("*", fingerprint)
        .select("*", word_index)
        .join(broadcast(bitmap), "word", "left")
        .withColumn("survives", coalesce(mask.bitwiseAND(col("bits")) != 0, lit(False)))
        .withColumn("full_hash", when(col("survives"), unhex(sha2("text", 256))))
        .drop("outline", "word", "bits")
    )


def _find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).count().filter("count > 1").select(key)
