"""Pipeline that converts raw documents into packed training sequences.

    spark-submit corpus_pipeline.py SOURCE DESTINATION

Filters out toxic documents, removes exact and near duplicates, rebalances the sources so that
none dominates, and packs the result. Each stage's output is written to storage before the next
stage reads it, so losing an executor only recomputes part of one stage.

All stages treat null text as empty, never truncate text, and return an empty table for empty
input. Every stage except the last preserves its input columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from lotline.llm.corpus import read_documents, read_labels
from lotline.llm.exact_dedup import drop_exact_duplicates
from lotline.llm.mixing import compute_damped_weights, select_mixed_documents
from lotline.llm.near_dedup import drop_near_duplicates
from lotline.llm.packing import pack_best_fit
from lotline.llm.queries import SEQUENCE_TOKENS, tokenize_into_pieces
from lotline.llm.scratch import write_step
from lotline.llm.toxicity import ToxicityModel
from lotline.session import build_session
from lotline.workspace import new_folder, staging_scope


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the tables in ``sf_dir``.

    Rows are classified by text only. If no document is labelled toxic, all rows are kept.
    """
    model = ToxicityModel.fit(read_documents(spark, sf_dir), read_labels(spark, sf_dir))
    return model.drop_toxic(docs)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping exactly one row with the largest id per distinct text."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each cluster of near duplicates (80% five-word shingle overlap).

    Rows with no words or a null id are kept. Rows sharing an id are kept or dropped together.
    """
    return drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources, downsampling those larger than the mean size.

    Rows with a null source count as one source. Duplicate rows and null ids are treated normally.
    """
    return select_mixed_documents(docs, compute_damped_weights(docs))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all rows, including duplicates, into 1,024-token sequences.

    Returns each piece's position and ``ids``; use ``assemble_sequences`` to concatenate them.
    """
    packed_df = pack_best_fit(tokenize_into_pieces(docs), SEQUENCE_TOKENS)
    return packed_df.select(*packed_df.drop("ids").columns, "ids")


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("near_dedup", without_near_copies),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str, destination: str | None = None) -> DataFrame:
    """Run ``STAGES`` on the documents in ``sf_dir``, writing a new folder per stage name."""
    destination = destination or new_folder(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for stage_name, stage_fn in STAGES:
        with staging_scope(spark):
            docs = write_step(
                stage_fn(spark, docs, sf_dir), f"{destination}/{stage_name}"
            )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="From raw documents to packed sequences."
    )
    parser.add_argument("source", help="folder of documents.parquet and labels.parquet")
    parser.add_argument("destination", help="folder for the result of each stage")
    arguments = parser.parse_args()
    with build_session() as session:
        run(session, arguments.source, arguments.destination)
