"""Test near-duplicate detection and connected components against brute-force references."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from lotline.llm.components import connected_components
from lotline.llm.minhash import MinHasher
from lotline.llm.near_dedup import drop_near_duplicates, mark_near_duplicates
from lotline.llm.queries import near_duplicates
from lotline.llm.tiles import assign_blocks
from lotline.workspace import small_table
from tests.llm import corpora
from tests.llm.corpora import make_documents_df, replace_random_words, random_words
from tests.support import assert_same_rows

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def shingles(text: str | None, shingle_size: int) -> set[tuple]:
    words = corpora.split_words(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    return {tuple(words[start : start + shingle_size]) for start in starts}


def reference_connected_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_dedup(rows: list[tuple], shingle_size: int) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text, shingle_size) for doc_id, text in rows}
    inverted_index, edges = defaultdict(list), []
    for a, doc_shingles in shingle_sets.items():
        overlaps = Counter(
            b for shingle in doc_shingles for b in inverted_index[shingle]
        )
        edges += [
            (a, b)
            for b, n in overlaps.items()
            if 5 * n >= 4 * (len(doc_shingles) + len(shingle_sets[b]) - n)
        ]
        for shingle in doc_shingles:
            inverted_index[shingle].append(a)
    roots = reference_connected_components(shingle_sets, edges)
    return [(a, len(shingle_sets[a]), roots[a], roots[a] == a) for a in shingle_sets]


def make_near_duplicate_corpus() -> list[tuple]:
    """Build clusters with similarities above and below the threshold, a long chain, and boilerplate."""
    rng = random.Random(1)
    template, shared_prefix, chain_words = (
        random_words(rng, 100),
        random_words(rng, 60),
        random_words(rng, 100),
    )
    texts = [replace_random_words(rng, template, rng.randint(2, 5)) for _ in range(120)]
    texts += [shared_prefix + random_words(rng, rng.randint(6, 12)) for _ in range(80)]
    texts += [
        chain_words := replace_random_words(rng, chain_words, 4) for _ in range(30)
    ]
    texts += [random_words(rng, 40)] * 100
    doc_ids = rng.sample(range(-(2**62), 2**62, 2**40), len(texts))
    return list(zip(doc_ids, map(" ".join, texts), strict=True))


def test_finds_all_duplicates_when_buckets_span_many_blocks(spark, large_data_plans):
    rows = make_near_duplicate_corpus()
    marked = mark_near_duplicates(
        make_documents_df(spark, rows), MinHasher(2), block_docs=16
    )
    expected = brute_force_dedup(rows, 2)
    assert 20 < sum(row[3] for row in expected) < 200
    assert_same_rows(marked.select(*RESULT_COLUMNS).collect(), expected)


def test_sample_corpus_matches_brute_force(spark, sample):
    expected = brute_force_dedup(corpora.read_sample_rows(sample), 2)
    assert_same_rows(near_duplicates(spark, sample).collect(), expected)


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    long_doc = random_words(random.Random(2), 200_000)
    rows = [
        *enumerate(
            [None, "", " \n", "One", "oNE\t", "É", "é", "a b c d e", "a b c d e f"]
        ),
        *enumerate(
            ["p q r s", "p q r s t", " ".join(long_doc), " ".join(long_doc[500:])], 10
        ),
    ]
    null_or_duplicate_id_rows = [
        (None, "one"),
        (4, "oNE\t"),
        (7, "a b c d e"),
        (7, "other words here"),
    ]
    docs = corpora.with_clashing_columns(
        make_documents_df(spark, rows + null_or_duplicate_id_rows), "kept"
    )
    marked = mark_near_duplicates(docs, MinHasher(2)).collect()
    corpora.assert_clashing_columns_preserved(marked, "kept")
    expected = brute_force_dedup(rows, 2)
    assert {
        (4, 1, 3, False),
        (6, 1, 6, True),
        (8, 5, 7, False),
        (11, 4, 11, True),
    } < set(expected)
    expected += [
        (None, 1, None, True),
        (4, 1, 3, False),
        (7, 4, 7, True),
        (7, 2, 7, True),
    ]
    assert_same_rows(
        [[row[name] for name in RESULT_COLUMNS] for row in marked], expected
    )


def test_drop_keeps_first_doc_per_cluster_with_five_word_shingles(spark):
    rng = random.Random(3)
    base = random_words(rng, 200)
    texts = [
        replace_random_words(rng, base, 1),
        base,
        replace_random_words(rng, base, 12),
        ["a", "b"],
        ["A", "b"],
        ["a"],
    ]
    docs = make_documents_df(spark, enumerate(map(" ".join, texts)))
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    assert sorted(row.doc_id for row in deduped.collect()) == [0, 2, 3, 5]


def test_handles_empty_input(spark):
    assert (
        mark_near_duplicates(make_documents_df(spark, []))
        .select(*RESULT_COLUMNS)
        .collect()
        == []
    )


def test_rejects_out_of_range_threshold():
    with pytest.raises(ValueError, match="between 0 and 1"):
        MinHasher(threshold=80)


def test_large_component_blocks_are_paired_only_with_other_components(spark):
    members = spark.range(10_000).selectExpr(
        "0L group", "id doc_id", "if(id < 5, id, 5) component"
    )
    blocks = assign_blocks(members, lit(1), 100)
    assert blocks.agg(F.sum("n_partners")).first()[0] == 9_995 + 5 * 101
    assert blocks.groupBy("block").count().agg(F.max("count")).first()[0] < 150


def test_connected_components_handles_chain_star_and_degenerate_edges(spark):
    chain = random.Random(4).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(1000, 1500)),
        (-7, 9000),
    ]
    edges_df = small_table(
        spark, [*edges, *edges[:9], (8000, 8000), (None, 3)], "a long, b long"
    )
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    expected = [(node, root) for node, root in roots.items() if node != root]
    assert_same_rows(connected_components(edges_df).collect(), expected)
