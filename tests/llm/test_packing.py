"""Test tokenization, splitting and best-fit packing against ``tokenizers`` and a sequential packer."""

import bisect
import json
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from lotline.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_best_fit,
    plan_bin_assignments,
)
from lotline.llm.queries import packed_pieces
from lotline.llm.tokens import tokenize
from lotline.llm.word_encoder import is_safe_to_split
from lotline.workspace import small_table
from tests.llm import corpora
from tests.llm.corpora import make_documents_df
from tests.support import assert_same_rows, configured


def make_pieces_df(spark, lengths):
    rows = [(doc_id, 0, length) for doc_id, length in enumerate(lengths)]
    return small_table(spark, rows, "doc_id long, piece int, length long")


def sequential_best_fit(lengths: list[int], capacity: int) -> int:
    free_space: list[int] = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def validate_and_count_sequences(packed_rows: list, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(spark, tokenizer_dir, vocabulary):
    rng = random.Random(6)
    path = os.path.join(tokenizer_dir, vocabulary)
    parts = [
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "\xa0",
        "\u0085",
        "\u3000",
        "\x1c",
        "'s",
        "'",
        "a",
        "The",
    ]
    parts += ["é", "я", "語", "😀", "12", "!?", ".", ",", "\0", "<|endoftext|>"]
    texts = [
        None,
        "",
        *("".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(3000)),
    ]
    tokenizer = Tokenizer.from_file(path)
    assert is_safe_to_split(json.loads(tokenizer.to_str())) == vocabulary.startswith(
        "byte"
    )
    for row in tokenize(
        make_documents_df(spark, enumerate(texts)), path, end_id=2
    ).collect():
        expected = [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 2]
        assert (np.frombuffer(row.ids, "<u4").tolist(), row.n_tokens) == (
            expected,
            len(expected),
        )


def test_rejects_token_ids_that_overflow_id_bytes(spark, tokenizer_file):
    with pytest.raises(ValueError, match="do not fit"):
        tokenize(make_documents_df(spark, []), tokenizer_file, end_id=2, id_bytes=1)


def test_sample_corpus_matches_reference_packing(spark, sample, encode):
    expected = []
    for doc_id, text in corpora.read_sample_rows(sample):
        token_ids = np.array([*encode(text), 2], "<u4")
        for piece, end in enumerate(reversed(range(len(token_ids), 0, -1024))):
            start = max(end - 1024, 0)
            expected.append(
                (doc_id, piece, start, end - start, zlib.crc32(token_ids[start:end]))
            )
    packed_rows = packed_pieces(spark, sample).collect()
    assert_same_rows([row[:5] for row in packed_rows], expected)
    reference_count = sequential_best_fit([row.length for row in packed_rows], 1024)
    assert validate_and_count_sequences(packed_rows, 1024) <= reference_count + 1


@pytest.mark.parametrize("shape", ["any", "short", "one_hot_length"])
def test_packing_efficiency_matches_sequential_best_fit(spark, shape):
    rng = random.Random(7)
    lengths = {
        "any": [rng.randint(1, 256) for _ in range(3000)],
        "short": [min(int(rng.lognormvariate(3.3, 0.7)) + 1, 256) for _ in range(3000)],
        "one_hot_length": [100] * 1000 + [1] * 2000 + [27] * 50,
    }[shape]
    packed_rows = pack_best_fit(make_pieces_df(spark, lengths), 256).collect()
    assert sorted((row.doc_id, row.length) for row in packed_rows) == list(
        enumerate(lengths)
    )
    assert validate_and_count_sequences(
        packed_rows, 256
    ) <= 1.005 * sequential_best_fit(lengths, 256)


def test_assigns_longest_piece_to_tightest_fitting_bin():
    assignments, n_sequences = plan_bin_assignments(
        {6: 1, 5: 3}, {4: 1, 6: 2, 9: 1}, 10, n_sequences=4
    )
    actual = [
        (assignment.length, assignment.gap, assignment.first_gap)
        for assignment in assignments
    ]
    assert actual == [(6, 6, 0), (5, 6, 1), (5, 9, 0), (5, 10, 4)]
    assert n_sequences == 5


def test_packing_is_independent_of_partitioning(spark):
    pieces = make_pieces_df(spark, [3, 5, 7] * 40)
    with configured(spark, {"spark.sql.shuffle.partitions": "17"}):
        repartitioned_rows = pack_best_fit(pieces.repartition(5), 10).collect()
    assert_same_rows(pack_best_fit(pieces, 10).collect(), repartitioned_rows)


def test_edge_case_rows_round_trip_through_sequences(spark, tokenizer_file, encode):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, " a" * 15),
    ]
    rows += [(5, " a" * 16), (6, "long " * 100_000)]
    docs = corpora.with_clashing_columns(
        make_documents_df(spark, rows), "ids", "length", "offset"
    )
    packed_df = pack_best_fit(
        split_into_pieces(tokenize(docs, tokenizer_file, 2).drop("text"), 16), 16
    )
    packed_rows = packed_df.collect()
    corpora.assert_clashing_columns_preserved(packed_rows, "ids", "length", "offset")
    validate_and_count_sequences(packed_rows, 16)
    boundary_pieces = [
        (row.doc_id, row.piece, row.length)
        for row in packed_rows
        if row.doc_id in (4, 5)
    ]
    assert sorted(boundary_pieces) == [(4, 0, 16), (5, 0, 1), (5, 1, 16)]
    sequences = dict(
        assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    restored = defaultdict(list)
    expected = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row.piece):
        token_ids = np.frombuffer(
            sequences[row.sequence_id], "<u4", row.length, 4 * row.offset
        )
        restored[row.doc_id] += token_ids.tolist()
    for doc_id, text in rows:
        expected[doc_id] += [*encode(text), 2]
    assert restored == expected


def test_rejects_invalid_piece_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_best_fit(make_pieces_df(spark, [0, 4, 11, None]), 10)


def test_handles_empty_input(spark):
    assert (
        pack_best_fit(make_pieces_df(spark, []), 10)
        .select("sequence_id", "offset")
        .collect()
        == []
    )
