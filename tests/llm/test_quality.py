"""Test text metrics against a Python reference and the false rejection bound of calibrated rules."""

import math
import random
import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from lotline.llm.quality import QualityRules, binomial_cdf
from lotline.llm.queries import quality_verdicts
from lotline.llm.text_measures import TEXT_METRICS, with_text_metrics
from lotline.workspace import small_table
from tests.llm import corpora
from tests.llm.corpora import make_documents_df, random_words, split_words
from tests.support import assert_same_rows, physical_plan


def reference_metrics(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, x in enumerate(trigrams)
        if counts[x] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_labels_df(spark, rows):
    return small_table(spark, rows, "doc_id long, quality int")


def test_metrics_match_reference_on_random_and_edge_case_rows(spark):
    rng, fragments = random.Random(13), [
        "a",
        "b",
        "A",
        "😀",
        "#",
        " ",
        " ",
        " ",
        "\n",
        "\r",
        "\xa0",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 80))) for _ in range(2000)]
    texts += [
        None,
        "a a a",
        "a a a a",
        "la " * 200_000,
        " ".join(random_words(rng, 200_000)),
    ]
    docs = make_documents_df(spark, [*enumerate(texts), (0, texts[0]), (None, "no id")])
    metrics_df = with_text_metrics(corpora.with_clashing_columns(docs, "n_words"))
    assert not re.search("Python|Arrow|Exchange", physical_plan(metrics_df))
    rows = metrics_df.collect()
    corpora.assert_clashing_columns_preserved(rows, "n_words")
    assert len(rows) == len(texts) + 2
    for row in rows:
        assert tuple(row[name] for name in TEXT_METRICS[:5]) == reference_metrics(
            row.text
        )


def test_binomial_cdf_matches_exact_values(spark):
    cases = [(0, 59), (1, 59), (7, 300), (20, 20), (4900, 100_000)]
    df = small_table(spark, cases, "k long, n long")
    for k, n, probability in df.select(
        "*", binomial_cdf(col("k"), col("n"), 0.05)
    ).collect():
        term = total = 19**n
        for count in range(1, k + 1):
            total += (term := term * (n - count + 1) // (19 * count))
        assert math.isclose(probability, Fraction(total, 20**n), rel_tol=1e-8)


def test_false_rejection_rate_is_bounded_per_stratum(spark, either_plan):
    """Symbol counts overlap between good code and low-quality text, and one stratum has few labels."""
    rng = random.Random(14)
    rows = []
    ground_truth = {}
    strata = [
        ("prose", 9000, 20),
        (None, 900, 20),
        ("code", 900, 160),
        ("rare", 40, 20),
    ]
    for stratum, size, max_symbols in strata:
        for doc_id in range(len(rows), len(rows) + size):
            ground_truth[doc_id] = rng.random() < 0.8
            n_symbols = (
                rng.randint(0, max_symbols)
                if ground_truth[doc_id]
                else rng.randint(100, 400)
            )
            rows.append((doc_id, stratum, 200, 1000, n_symbols, 0, 0, 10, 20, 0))
    schema = ", ".join(
        ["doc_id long, lang string", *(f"{name} long" for name in TEXT_METRICS)]
    )
    metrics_df = small_table(spark, rows, schema)
    labels = make_labels_df(
        spark, [(n, int(is_good)) for n, is_good in ground_truth.items() if n % 2]
    )
    rules = QualityRules.calibrate(metrics_df, labels)
    assert (
        list(rules.cutoffs) == ["symbols"] and 0.1 <= rules.cutoffs["symbols"] <= 0.16
    )
    held_out = [row for row in rules.judge(metrics_df).collect() if row.doc_id % 2 == 0]

    def rejection_rate(stratum: str | None, is_good: bool) -> float:
        kept_flags = [
            x.kept
            for x in held_out
            if x.lang == stratum and ground_truth[x.doc_id] == is_good
        ]
        return kept_flags.count(False) / len(kept_flags)

    assert all(
        rejection_rate(stratum, True) <= 0.05
        for stratum in ("prose", None, "code", "rare")
    )
    assert (
        min(
            rejection_rate("prose", False),
            rejection_rate(None, False),
            rejection_rate("code", False),
        )
        > 0.7
    )
    calibrated = {row.stratum: row for row in rules.strata.table.collect()}
    assert (
        calibrated["code"].leniency
        > calibrated["prose"].leniency
        == calibrated[None].leniency
        == 1
    )
    assert "rare" not in calibrated and rejection_rate("rare", False) == 0
    assert all(row.p_value <= 0.05 / 4 for row in calibrated.values())


@pytest.mark.parametrize(
    "labels", [[], [(1, 1), (1, 0), (2, None), (None, 1), (99, 0)]]
)
def test_falls_back_to_base_rule_with_too_few_labels(spark, labels):
    unique_words = [f"w{n}" for n in range(50)]
    texts = [
        None,
        unique_words,
        unique_words[:49],
        unique_words + ["la"] * 50,
        unique_words + ["la"] * 51,
    ]
    rows = [(n, words and " ".join(words), None) for n, words in enumerate(texts)]
    docs = make_documents_df(
        spark, [*rows, rows[1], (None, *rows[1][1:])], "lang string"
    )
    metrics_df = with_text_metrics(corpora.with_clashing_columns(docs, "kept"))
    verdicts = (
        QualityRules.calibrate(metrics_df, make_labels_df(spark, labels))
        .judge(metrics_df)
        .collect()
    )
    corpora.assert_clashing_columns_preserved(verdicts, "kept")
    assert [row.kept for row in verdicts] == [
        False,
        True,
        False,
        True,
        False,
        True,
        True,
    ]
    assert all(row.kept != row.base_failed for row in verdicts)


def test_empty_input_returns_no_rows(spark):
    metrics_df = with_text_metrics(make_documents_df(spark, [], "lang string"))
    assert (
        QualityRules.calibrate(metrics_df, make_labels_df(spark, []))
        .judge(metrics_df)
        .collect()
        == []
    )


def test_sample_corpus_metrics_and_false_rejection_rate(spark, sample):
    verdicts = quality_verdicts(spark, sample).collect()
    expected = [
        (doc_id, *reference_metrics(text))
        for doc_id, text in corpora.read_sample_rows(sample)
    ]
    assert_same_rows([row[:6] for row in verdicts], expected)
    labels = dict(corpora.read_sample_rows(sample, "labels", ["doc_id", "quality"]))
    kept_flags = [
        row.kept for row in verdicts if labels.get(row.doc_id) and not row.base_failed
    ]
    assert kept_flags.count(False) <= 0.05 * len(kept_flags)
