"""Test binary token shards: the Feistel permutation, write/read round trips and resumed reads."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotline.llm.feistel import permute
from lotline.llm.queries import END_OF_TEXT, training_shards
from lotline.llm.token_shards import ShardFormat, read_sequences, write_token_shards
from tests.llm import corpora
from tests.llm.corpora import make_documents_df, random_words
from tests.support import configured

SMALL_SHARD_FORMAT = ShardFormat(END_OF_TEXT, sequence_length=32, shard_sequences=500)


def make_edge_case_rows() -> list[tuple]:
    rng = random.Random(8)
    texts = [
        None,
        "",
        *(" ".join(random_words(rng, n_words)) for n_words in [*range(1, 40), 20_000]),
    ]
    return [
        *enumerate(texts),
        (None, "no id"),
        (99, "twice"),
        (99, "twice"),
        (99, "a tie"),
    ]


def reconstruct_documents(shard_dir, index: list) -> Counter:
    """Recover each document's token IDs by restoring the sequences to token stream order."""
    sequences = list(read_sequences(str(shard_dir)))
    assert [zlib.crc32(sequences[row.slot]) for row in index] == [
        row.ids_crc32 for row in index
    ]
    sorted_index = sorted(index, key=lambda row: row.sequence_id)
    stream = np.concatenate(
        [sequences[row.slot][: row.n_tokens] for row in sorted_index]
    )
    documents = np.split(stream, np.flatnonzero(stream == END_OF_TEXT) + 1)
    assert not len(documents.pop())
    return Counter(tuple(token_ids[:-1].tolist()) for token_ids in documents)


def shard_contents(shard_dir) -> list[bytes]:
    return [path.read_bytes() for path in sorted(shard_dir.glob("shard-*"))]


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory, tokenizer_file):
    shard_dir = tmp_path_factory.mktemp("shards") / "with space"
    docs = corpora.with_clashing_columns(
        make_documents_df(spark, make_edge_case_rows()), "ids", "offset"
    )
    return (
        shard_dir,
        write_token_shards(
            docs, str(shard_dir), tokenizer_file, SMALL_SHARD_FORMAT, key=1
        ).collect(),
    )


@settings(max_examples=60)
@given(st.integers(0, 5000), st.integers(-(2**63), 2**63))
def test_permute_is_bijective_for_any_size_and_key(size, key):
    assert sorted(permute(np.arange(size), size, key)) == list(range(size))


def test_permutation_is_keyed_elementwise_and_uncorrelated():
    values = np.arange(20_000)
    permuted = permute(values, len(values), 1)
    assert permute(values[77:80], len(values), 1).tolist() == permuted[77:80].tolist()
    for other in (values, np.roll(permuted, 1), permute(values, len(values), 2)):
        assert abs(np.corrcoef(permuted, other)[0, 1]) < 0.03
    with pytest.raises(ValueError, match="have a place"):
        permute(values, 10, 1)


def test_round_trip_preserves_all_documents(written, encode):
    assert reconstruct_documents(*written) == Counter(
        tuple(encode(text)) for _, text in make_edge_case_rows()
    )


def test_shards_store_slot_ranges_at_fixed_stride(written):
    shard_dir, index = written
    contents = shard_contents(shard_dir)
    assert len(contents) > 4 and {len(content) for content in contents[:-1]} == {
        500 * 64
    }
    assert sorted(row.slot for row in index) == list(
        range(sum(map(len, contents)) // 64)
    )
    for row in index:
        assert (row.shard, row.byte_offset // 64) == divmod(row.slot, 500)
        assert row.offsets[0] == 0 and len(row.offsets) == len(row.doc_ids)
    assert {x for row in index for x in row.doc_ids} == {
        doc_id for doc_id, _ in make_edge_case_rows()
    }


def test_reading_resumes_at_any_slot(written):
    shard_dir, index = written
    all_bytes = b"".join(shard_contents(shard_dir))
    for slot in (1, 499, 500, len(index) - 1, len(index)):
        assert b"".join(read_sequences(str(shard_dir), slot)) == all_bytes[slot * 64 :]


def test_shards_are_independent_of_partitioning_and_row_order(
    spark, written, tmp_path, tokenizer_file
):
    docs = make_documents_df(spark, make_edge_case_rows()[::-1]).repartition(5)
    with configured(spark, {"spark.sql.shuffle.partitions": "17"}):
        write_token_shards(
            docs,
            str(tmp_path / "again"),
            tokenizer_file,
            SMALL_SHARD_FORMAT,
            key=1,
            waves=1,
        )
    assert shard_contents(tmp_path / "again") == shard_contents(written[0])


def test_raises_if_output_directory_exists(spark, tmp_path, tokenizer_file):
    with pytest.raises(FileExistsError):
        write_token_shards(
            make_documents_df(spark, []),
            str(tmp_path),
            tokenizer_file,
            SMALL_SHARD_FORMAT,
        )


def test_empty_input_writes_no_sequences(spark, tmp_path, tokenizer_file):
    shard_dir = str(tmp_path / "none")
    assert (
        write_token_shards(
            make_documents_df(spark, []), shard_dir, tokenizer_file, SMALL_SHARD_FORMAT
        ).collect()
        == []
    )
    assert list(read_sequences(shard_dir)) == []


def test_sample_corpus_round_trip(spark, sample, tmp_path, encode):
    index = training_shards(spark, sample, str(tmp_path / "sample")).collect()
    expected = Counter(
        tuple(encode(text)) for _, text in corpora.read_sample_rows(sample)
    )
    assert reconstruct_documents(tmp_path / "sample", index) == expected
