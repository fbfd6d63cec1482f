"""Test exact deduplication against reference SQL and hand-written cases."""

from lotline.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from lotline.llm.queries import exact_duplicates
from tests.llm import corpora
from tests.llm.corpora import make_documents_df
from tests.support import assert_matches_statement, assert_same_rows

LONG_TEXT = "x" * 1_000_000
# Each case is (doc_id, text, expected keep_id, expected group_size).
CASES = [
    (1, None, 2, 2),
    (2, "", 2, 2),
    (3, "same", 4, 4),
    (4, "same", 4, 4),
    (4, "same", 4, 4),
    (None, "same", 4, 4),
    (5, "Same", 5, 1),
    (6, "same ", 6, 1),
    (7, LONG_TEXT + "a", 9, 2),
    (8, LONG_TEXT + "b", 8, 1),
    (9, LONG_TEXT + "a", 9, 2),
    (None, "no id", None, 2),
    (None, "no id", None, 2),
    *((-doc_id, "hot", -1, 200) for doc_id in range(1, 201)),
]


def test_deduplicates_only_identical_texts(spark, either_plan):
    docs = corpora.with_clashing_columns(
        make_documents_df(spark, [case[:2] for case in CASES]), "kept"
    )
    marked = mark_exact_duplicates(docs).collect()
    corpora.assert_clashing_columns_preserved(marked, "kept")
    assert_same_rows(
        [
            (row.doc_id, row.text, row.keep_id, row.group_size, row.kept)
            for row in marked
        ],
        [(*case, case[0] == case[2]) for case in CASES],
    )
    deduped = drop_exact_duplicates(docs)
    assert deduped.columns == docs.columns
    assert_same_rows(deduped.select("doc_id").collect(), {(case[2],) for case in CASES})


def test_bitmap_collisions_do_not_affect_results(spark, sample, monkeypatch):
    monkeypatch.setattr("lotline.llm.exact_dedup._BITMAP_WORDS", 1)
    assert_matches_statement(
        exact_duplicates(spark, sample), sample, "exact_duplicates"
    )


def test_handles_empty_input(spark):
    assert drop_exact_duplicates(make_documents_df(spark, [])).collect() == []


def test_sample_corpus_matches_reference_sql(spark, sample):
    assert_matches_statement(
        exact_duplicates(spark, sample), sample, "exact_duplicates"
    )
