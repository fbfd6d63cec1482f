"""End-to-end pipeline tests on a corpus that exercises every stage."""

import random
from collections import Counter

import numpy as np

import corpus_pipeline
from tests.llm import corpora
from tests.llm.corpora import make_documents_df, replace_random_words, random_words
from tests.llm.test_packing import validate_and_count_sequences
from tests.llm.test_toxicity import insert_insults, make_labels_df


def write_corpus(spark, source_dir, rows, labels) -> list[str]:
    docs = corpora.with_clashing_columns(
        make_documents_df(spark, rows, "source string"), "score", "slot"
    )
    docs.write.parquet(f"{source_dir}/documents.parquet")
    make_labels_df(spark, labels).write.parquet(f"{source_dir}/labels.parquet")
    return docs.columns


def test_each_stage_produces_expected_output(spark, tmp_path, encode):
    rng = random.Random(15)
    clean_words = [random_words(rng, 150) for _ in range(600)]
    rows = [
        (n, " ".join(words), "hot" if n % 3 else f"s{n % 4}")
        for n, words in enumerate(clean_words)
    ]
    toxic = [
        (1000 + n, " ".join(insert_insults(rng, random_words(rng, 150))), "hot")
        for n in range(80)
    ]
    exact_dups = [(-1 - n, *rows[n][1:]) for n in range(20)]
    near_dups = [
        (2000 + n, " ".join(replace_random_words(rng, clean_words[n], 1)), "hot")
        for n in range(20)
    ]
    edge_cases = [(3000, None, "s0"), (3001, "", "s0"), (None, "no id", "s1"), rows[5]]
    labels = [(row[0], int(row in toxic)) for row in (rows + toxic)[::2]]
    columns = write_corpus(
        spark, tmp_path, rows + toxic + exact_dups + near_dups + edge_cases, labels
    )

    pieces = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").collect()
    stage_paths = [f"{tmp_path}/out/{name}" for name, _ in corpus_pipeline.STAGES]
    stage_dfs = [spark.read.parquet(path) for path in stage_paths[:-1]]
    assert all(df.columns == columns for df in stage_dfs)
    non_toxic, exact_deduped, near_deduped, mixed = (
        Counter(row.doc_id for row in df.collect()) for df in stage_dfs
    )
    assert non_toxic == Counter(
        row[0] for row in rows + exact_dups + near_dups + edge_cases
    )
    assert exact_deduped == Counter(
        row[0] for row in rows + near_dups + edge_cases[1:3]
    )
    assert near_deduped == Counter(row[0] for row in rows + edge_cases[1:3])
    assert mixed < near_deduped and {
        rows[doc_id][2] for doc_id in near_deduped - mixed
    } == {"hot"}

    validate_and_count_sequences(pieces, 1024)
    expected_token_ids = {
        row.doc_id: [*encode(row.text), 2] for row in stage_dfs[-1].collect()
    }
    assert {
        row.doc_id: np.frombuffer(row.ids, "<u4").tolist() for row in pieces
    } == expected_token_ids


def test_handles_empty_corpus(spark, tmp_path, tokenizer_dir):
    write_corpus(spark, tmp_path, [], [])
    assert (
        corpus_pipeline.run(spark, str(tmp_path)).select("sequence_id").collect() == []
    )
