"""Test substring deduplication against a reference that stores every sliding window in a set."""

import hashlib
import random

import pytest

from lotline.llm.exchange import ExchangeConfig
from lotline.llm.queries import repeated_passages
from lotline.llm.substring_dedup import find_longest_repeats, remove_repeated_passages
from tests.llm import corpora
from tests.llm.corpora import make_documents_df, random_words, split_words
from tests.support import assert_same_rows

# Small buckets and a low fan-out force a multi-hop exchange.
MULTI_HOP_SIZING = ExchangeConfig(bucket_records=200, fan_out=4)


def reference_substring_dedup(
    rows: list[tuple], window_size: int
) -> dict[int, list[str]]:
    seen, deduped = set(), {}
    for doc_id, text in sorted(rows):
        words, removed = split_words(text), set()
        for start in range(len(words) - window_size + 1):
            passage = tuple(words[start : start + window_size])
            if passage in seen:
                removed.update(range(start, start + window_size))
            seen.add(passage)
        deduped[doc_id] = [
            word for position, word in enumerate(words) if position not in removed
        ]
    return deduped


def make_overlapping_corpus(rng: random.Random) -> list[tuple]:
    """Build documents from slices of shared passages; a third contain the first passage in full."""
    passages = [random_words(rng, 70) for _ in range(4)] + [
        ["la"] * 45,
        ["tic", "tac", "toe"] * 15,
    ]
    texts = []
    for index in range(90):
        words = passages[0] * (index % 3 == 0)
        for _ in range(rng.randint(0, 3)):
            start = rng.randint(0, 30)
            words += random_words(rng, rng.randint(0, 9))
            words += rng.choice(passages)[start : start + rng.randint(15, 40)]
        texts.append(
            "".join(word + rng.choice([" ", "\n", "\t ", "\x0b"]) for word in words)
        )
    return list(zip(rng.sample(range(-(2**63), 2**63, 2**50), 90), texts, strict=True))


@pytest.mark.parametrize("window", [1, 20, 27])
def test_removes_only_later_occurrences_of_each_window(spark, large_data_plans, window):
    rows = make_overlapping_corpus(random.Random(window))
    deduped = remove_repeated_passages(
        make_documents_df(spark, rows), window, MULTI_HOP_SIZING
    ).collect()
    assert {
        row.doc_id: split_words(row.text) for row in deduped
    } == reference_substring_dedup(rows, window)
    n_words = {doc_id: len(split_words(text)) for doc_id, text in rows}
    assert {
        row.doc_id: len(split_words(row.text)) + row.n_removed for row in deduped
    } == n_words


def test_sample_corpus_matches_reference(spark, sample):
    rows = corpora.read_sample_rows(sample)
    deduped = reference_substring_dedup(rows, 20)
    expected = []
    for doc_id, text in rows:
        n_words = len(split_words(text))
        digest = hashlib.sha256(" ".join(deduped[doc_id]).encode())
        expected.append(
            (doc_id, n_words, n_words - len(deduped[doc_id]), digest.hexdigest())
        )
    assert_same_rows(repeated_passages(spark, sample).collect(), expected)


def test_preserves_whitespace_in_edge_case_rows(spark):
    first_row = (1, " a b\nc  d ")
    rows = [
        first_row,
        first_row,
        (2, "x\n\na b c é f\n"),
        (3, None),
        (4, ""),
        (None, "a b c"),
    ]
    docs = make_documents_df(spark, [*rows, (5, "z " * 300_000)])
    deduped = remove_repeated_passages(
        corpora.with_clashing_columns(docs, "removed"), 3
    ).collect()
    corpora.assert_clashing_columns_preserved(deduped, "removed")
    assert_same_rows(
        [(row.doc_id, row.text, row.removed) for row in deduped],
        [
            *[(*first_row, [])] * 2,
            (2, "x\n\né f\n", [(1, 4)]),
            (3, "", []),
            (4, "", []),
            (None, "a b c", []),
            (5, "z ", [(1, 300_000)]),
        ],
    )


def test_window_doubles_until_no_candidates_remain(spark):
    rng = random.Random(5)
    long = random_words(rng, 90)
    short = random_words(rng, 12)
    texts = [
        long + short,
        random_words(rng, 7) + long,
        short + random_words(rng, 30),
        random_words(rng, 50),
    ]
    repeat_lengths_df = find_longest_repeats(
        make_documents_df(spark, enumerate(map(" ".join, texts)))
    )
    assert dict(repeat_lengths_df.collect()) == {0: 80, 1: 80, 2: 10}


def test_empty_input_returns_no_rows(spark):
    assert (
        remove_repeated_passages(make_documents_df(spark, []))
        .select("n_removed")
        .collect()
        == []
    )
