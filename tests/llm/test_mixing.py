"""Test Pfair source mixing against a sequential reference scheduler."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql.functions import lit

from lotline.llm.mixing import compute_damped_weights, mix_sources
from lotline.llm.queries import source_mixture
from tests.llm import corpora
from tests.llm.corpora import make_documents_df
from tests.support import assert_same_rows, configured


def make_docs_with_source(spark, rows):
    return make_documents_df(spark, rows, "source string")


def make_docs_from_counts(spark, counts: dict[str, int]):
    sources = Counter(counts).elements()
    return make_docs_with_source(
        spark, [(doc_id, "x", source) for doc_id, source in enumerate(sources)]
    )


def earliest_deadline_first(
    weights: dict[str, Fraction], block_counts: dict[str, int]
) -> list[str]:
    schedule, scheduled_counts = [], Counter()
    while True:
        released = [
            source
            for source in weights
            if scheduled_counts[source] // weights[source] <= len(schedule)
        ]
        source = min(
            released,
            key=lambda source: (
                math.ceil((scheduled_counts[source] + 1) / weights[source]),
                source,
            ),
        )
        if scheduled_counts[source] == block_counts[source]:
            return schedule
        schedule.append(source)
        scheduled_counts[source] += 1


def test_every_prefix_is_within_one_block_of_target_weights(spark, either_plan):
    raw_weights = {
        "web": 137,
        "code": 31,
        "books": 13,
        "law": 7,
        "news": 7,
        "chat": 3,
        "poems": 2,
    }
    weights = {source: Fraction(weight, 200) for source, weight in raw_weights.items()}
    block_counts = dict.fromkeys(raw_weights, 100) | {"web": 600}
    mixed = mix_sources(
        make_docs_from_counts(spark, block_counts),
        raw_weights,
        block_size=1,
        resolution=200,
    ).collect()
    selected_rows = sorted(
        (row for row in mixed if row.selected), key=lambda row: row.slot
    )
    assert [row.slot for row in selected_rows] == list(range(len(selected_rows)))
    assert [row.source for row in selected_rows] == earliest_deadline_first(
        weights, block_counts
    )
    assert len(mixed) == 1200 and all(
        row.release <= row.slot < row.deadline for row in mixed
    )
    prefix_counts = Counter()
    for length, row in enumerate(selected_rows, 1):
        prefix_counts[row.source] += 1
        assert all(
            abs(prefix_counts[source] - weight * length) < 1
            for source, weight in weights.items()
        )


def test_mixture_is_weighted_by_text_length_and_independent_of_partitioning(spark):
    rng = random.Random(9)
    rows = [
        (n, "x" * rng.randint(1, 20 + 70 * (n % 2)), "ab"[n % 2]) for n in range(2000)
    ]
    docs = make_docs_with_source(spark, rows)
    weights = {"a": 0.25, "b": 0.75}
    mixed = mix_sources(docs, weights, block_size=200).collect()
    sizes = Counter()
    for row in mixed:
        sizes[row.source] += len(row.text) * row.selected
    assert sizes["a"] / sizes.total() == pytest.approx(0.25, abs=0.01)
    with configured(spark, {"spark.sql.shuffle.partitions": "17"}):
        assert_same_rows(
            mix_sources(docs.repartition(7), weights, block_size=200).collect(), mixed
        )


def test_upsamples_small_source_in_whole_epochs(spark):
    docs = make_docs_from_counts(spark, {"small": 10, "large": 100})
    mixed = mix_sources(docs, {"small": 1, "large": 1}, 1, size=lit(1), epochs=3)
    selected_counts = Counter(
        (row.source, row.epoch) for row in mixed.filter("selected").collect()
    )
    assert selected_counts == {
        ("small", 0): 10,
        ("small", 1): 10,
        ("small", 2): 10,
        ("large", 0): 31,
    }


def test_damping_downsamples_only_large_source(spark):
    docs = make_docs_from_counts(spark, {"hot": 900, "a": 50, "b": 49, "tiny": 1})
    mixed = mix_sources(docs, compute_damped_weights(docs), block_size=1).filter(
        "selected"
    )
    selected_counts = dict(mixed.groupBy("source").count().collect())
    damped_count = pytest.approx(math.sqrt(900 * 250), abs=10)
    assert selected_counts == {"hot": damped_count, "a": 50, "b": 49, "tiny": 1}


def test_weight_below_resolution_does_not_truncate_mixture(spark):
    docs = make_docs_from_counts(spark, {"a": 500, "tiny": 1})
    mixed = mix_sources(docs, {"a": 1, "tiny": 1e-9}, block_size=1, resolution=40)
    assert mixed.filter("selected").count() == 501


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "a"),
        (2, "", "a"),
        (None, "xy", "a"),
        (3, "z", None),
        (3, "z", None),
    ]
    rows += [(4, "x" * 1_000_000, "long"), (5, "x", "unweighted"), (6, "x", "zero")]
    docs = corpora.with_clashing_columns(
        make_docs_with_source(spark, rows), "slot", "weight"
    )
    weights = {"a": 1, "": 1, "long": 2, "zero": 0, "absent": 5}
    mixed = mix_sources(docs, weights, block_size=10).collect()
    corpora.assert_clashing_columns_preserved(mixed, "slot", "weight")
    assert Counter(
        (row.source, row.weight, row.slot, row.selected) for row in mixed
    ) == {
        ("long", 0.5, 0, True): 1,
        (None, 0.25, 1, True): 2,
        ("a", 0.25, 2, True): 3,
        ("unweighted", None, None, False): 1,
        ("zero", None, None, False): 1,
    }
    assert sorted(row.offset for row in mixed if row.doc_id == 3) == [0, 1]


def test_handles_empty_input(spark):
    docs = make_docs_with_source(spark, [])
    assert (
        mix_sources(docs, compute_damped_weights(docs))
        .select("slot", "selected")
        .collect()
        == []
    )


def test_sample_corpus_has_contiguous_offsets_and_bounded_lag(spark, sample):
    mixed = source_mixture(spark, sample).collect()
    next_offsets = defaultdict(int)
    expected_sizes = [
        (doc_id, max(len(text), 1)) for doc_id, text in corpora.read_sample_rows(sample)
    ]
    assert_same_rows([(row.doc_id, row.size) for row in mixed], expected_sizes)
    for row in sorted(mixed, key=lambda row: (row.slot, row.offset)):
        assert row.offset == next_offsets[row.source]
        assert abs(row.block + 1 - row.weight * (row.slot + 1)) < 1
        next_offsets[row.source] += row.size
