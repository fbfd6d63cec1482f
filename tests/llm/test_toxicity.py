"""Test the toxicity classifier's accuracy on documents with held-out labels."""

import random
import zlib
from pathlib import Path

import numpy as np
import pytest

from lotline.llm.pu_learning import SparseRows, fit_non_negative_risk, sigmoid
from lotline.llm.queries import toxicity_scores
from lotline.llm.toxicity import ToxicityModel, TrainingConfig
from lotline.workspace import small_table
from tests.llm import corpora
from tests.llm.corpora import make_documents_df, replace_random_words, random_words

# Synthetic insult stems, each combined with various suffixes.
INSULTS = ("grumph", "snarkl", "blerg")


def insert_insults(rng: random.Random, words: list[str]) -> list[str]:
    insults = [
        rng.choice(INSULTS) + rng.choice(["", "s", "ing,", "ER!"]) for _ in range(4)
    ]
    return rng.sample(words + insults, len(words) + len(insults))


def make_corpus() -> list[tuple]:
    """Build a corpus in which every seventh document is toxic."""
    rng = random.Random(10)
    texts = (random_words(rng, rng.randint(30, 200)) for _ in range(1400))
    return [
        (n, " ".join(text if n % 7 else insert_insults(rng, text)))
        for n, text in enumerate(texts)
    ]


def make_labels_df(spark, rows):
    return small_table(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    positive_labels = make_labels_df(
        spark, [(doc_id, 1) for doc_id in range(0, 420, 7)]
    )
    config = TrainingConfig(max_positives=50, max_unlabelled=900)
    return ToxicityModel.fit(
        make_documents_df(spark, make_corpus()),
        positive_labels,
        prior=1 / 7,
        training=config,
    )


def test_positive_only_labels_detect_unlabelled_toxic_documents(spark, model):
    scored = model.score(make_documents_df(spark, make_corpus()[420:])).collect()
    assert [row.doc_id for row in scored if row.predicted] == list(range(420, 1400, 7))


@pytest.mark.parametrize("n_edits", [0, 3])
def test_fit_is_robust_to_heavily_duplicated_toxic_document(spark, n_edits):
    rng = random.Random(11)
    clean_words = random_words(rng, 300)
    toxic_words = insert_insults(rng, clean_words)
    duplicates = [
        (-n, " ".join(replace_random_words(rng, toxic_words, n_edits)))
        for n in range(1, 701)
    ]
    docs = make_documents_df(spark, make_corpus() + duplicates)
    labels = make_labels_df(
        spark, [(n, int(n < 0 or n % 7 == 0)) for n in range(-700, 1400, 2)]
    )
    model = ToxicityModel.fit(docs, labels)
    assert len(model.terms) < 100
    eval_rows = [
        *make_corpus(),
        (-1, " ".join(toxic_words)),
        (-2, " ".join(clean_words)),
    ]
    scored = model.score(make_documents_df(spark, eval_rows)).collect()
    assert {row.doc_id for row in scored if row.predicted} == {-1, *range(0, 1400, 7)}


def test_scores_edge_case_rows_and_long_text_without_truncation(spark, model):
    long_text = "calm words " * 100_000
    rows = [
        (1, None),
        (2, ""),
        (None, "GRUMPHISH, blergs!"),
        (3, long_text),
        (4, long_text + "blerg " * 999),
    ]
    docs = corpora.with_clashing_columns(
        make_documents_df(spark, rows + rows[:1]), "score"
    )
    scored = model.score(docs).collect()
    corpora.assert_clashing_columns_preserved(scored, "score")
    assert [row.predicted for row in scored] == [0, 0, 1, 0, 1, 0]
    assert 0 < scored[0].score == scored[1].score == scored[3].score
    assert model.drop_toxic(docs).collect() == docs.filter("doc_id < 4").collect()
    assert model.score(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, None), (None, 1), (99, 1)]])
def test_scores_are_zero_without_positive_examples(spark, labels):
    docs = make_documents_df(spark, [(1, "one"), (2, "two"), (None, "three")])
    scored = ToxicityModel.fit(docs, make_labels_df(spark, labels)).score(docs)
    assert {row.score for row in scored.collect()} == {0.0}


def test_scores_match_prior_without_informative_terms(spark):
    docs = make_documents_df(
        spark, [(0, None), (0, None), (None, "x"), *((n, "") for n in range(1, 10))]
    )
    labels = make_labels_df(spark, [(0, 1), *((n, 0) for n in range(10))])
    scored = ToxicityModel.fit(docs, labels).score(docs).collect()
    assert [row.score for row in scored] == pytest.approx([0.1] * 12, abs=0.01)


def test_estimated_risk_stays_near_zero_when_positives_can_be_memorised():
    one_hot = SparseRows(20, np.arange(20), np.arange(20), np.ones(20))
    featureless = SparseRows(200, *np.zeros((3, 0), int))
    weights = fit_non_negative_risk(one_hot, featureless, 20, prior=0.2, penalty=0)
    positive_scores, unlabelled_scores = (
        sigmoid(x.margins(weights)) for x in (one_hot, featureless)
    )
    assert (
        -np.log1p(-unlabelled_scores).mean() + 0.2 * np.log1p(-positive_scores).mean()
        > -0.02
    )


@pytest.mark.parametrize("prior", [0.1, 0.15, 0.2])
def test_overestimated_prior_does_not_flag_featureless_examples(prior):
    entries = np.arange(20), np.zeros(20, int), np.full(20, 8.0)
    positive = SparseRows(20, *entries)
    unlabelled = SparseRows(200, *entries)
    scores = sigmoid(
        unlabelled.margins(fit_non_negative_risk(positive, unlabelled, 1, prior, 0))
    )
    assert scores[:20].min() > 0.9 and scores[20:].max() < prior


def test_no_false_positives_with_small_training_set(spark, sample):
    source = str(Path(sample).with_name("sf0.001"))
    labels = dict(corpora.read_sample_rows(source, "labels", ["doc_id", "toxic"]))
    flagged_ids = [
        x.doc_id for x in toxicity_scores(spark, source).collect() if x.predicted
    ]
    flagged_labels = [labels[doc_id] for doc_id in flagged_ids if doc_id in labels]
    assert all(flagged_labels) and len(flagged_labels) > sum(labels.values()) / 2


def test_held_out_accuracy_on_sample_corpus(spark, sample):
    labels = dict(corpora.read_sample_rows(sample, "labels", ["doc_id", "toxic"]))
    scored = toxicity_scores(spark, sample).collect()
    assert len(scored) == len(corpora.read_sample_rows(sample))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in scored
    )
    eval_pairs = [
        (labels[x.doc_id], x.predicted)
        for x in scored
        if x.held_out and x.doc_id in labels
    ]
    assert np.mean([predicted for label, predicted in eval_pairs if label]) > 0.6
    assert np.mean([predicted for label, predicted in eval_pairs if not label]) < 0.03


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    def compute_scores(name: str, flip_held_out: bool) -> list:
        held_out = {n for n in range(1400) if zlib.crc32(b"%d" % n) % 4 == 2}
        labels = [
            (n, int((n % 7 == 0) != (flip_held_out and n in held_out)))
            for n in range(1400)
        ]
        make_documents_df(spark, make_corpus()).write.parquet(
            f"{tmp_path}/{name}/documents.parquet"
        )
        make_labels_df(spark, labels).write.parquet(f"{tmp_path}/{name}/labels.parquet")
        return sorted(toxicity_scores(spark, f"{tmp_path}/{name}").collect())

    assert compute_scores("true", flip_held_out=False) == compute_scores(
        "false", flip_held_out=True
    )
