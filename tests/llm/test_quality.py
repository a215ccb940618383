import numpy as np
import pytest
from pyspark.sql.functions import col, when

from cuadre.llm import quality, queries
from cuadre.llm.corpus import read_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_corpus,
    collect_ids,
    generate_text,
)


def test_label_model_recovers_accuracies_from_votes_alone():
    rng = np.random.default_rng(0)
    accuracy = np.array([0.95, 0.85, 0.7, 0.6, 0.9])
    coverage = np.array([0.6, 0.9, 1, 0.8, 0.3])
    true_labels = rng.random((50_000, 1)) < 0.7
    votes = np.where(rng.random((50_000, 5)) < accuracy, true_labels, ~true_labels)
    votes = np.where(rng.random(votes.shape) < coverage, votes, quality.ABSTAIN)
    model = quality.LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(accuracy, abs=0.015)
    assert model.good_share == pytest.approx(0.7, abs=0.015)


def test_fitted_model_is_fixed_point_of_reference_em_step():
    rng = np.random.default_rng(1)
    votes = np.where(rng.random((300, 3)) < 0.7, rng.integers(2, size=(300, 1)), 2)
    votes[::5] = rng.integers(3, size=(60, 3))
    model = quality.LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    vote_counts = np.tile(1 + np.eye(2, 3), (3, 1, 1))
    posteriors = []
    for row in votes:
        joint = np.array([1 - model.good_share, model.good_share])
        for labeller, vote in enumerate(row):
            joint *= model.voting[labeller, :, vote]
        for labeller, vote in enumerate(row):
            vote_counts[labeller, :, vote] += joint / joint.sum()
        posteriors.append(joint[1] / joint.sum())
    assert model.posterior(votes) == pytest.approx(posteriors)
    assert model.voting == pytest.approx(
        vote_counts / vote_counts.sum(2, keepdims=True), abs=1e-5
    )


def test_scorer_classifies_texts_when_all_labellers_abstain(spark):
    spam_words = ("buy", "now", "win")
    rows = [(n, generate_text(80, n, spam_words) + " $$$") for n in range(40)]
    rows += [(n, generate_text(80, n) + " Thanks") for n in range(40, 160)]
    text = col("text")
    labellers = {
        "dollars": when(text.contains("$"), False),
        "polite": when(text.contains("Thanks"), True),
        "ending": when(text.endswith("$"), False).when(text.endswith("s"), True),
    }
    model = quality.train_quality(make_corpus(spark, rows), labellers)
    unlabelled_df = make_corpus(
        spark, [(1, generate_text(80, 999, spam_words)), (2, generate_text(80, 999))]
    )
    assert {
        row.doc_id: row.keep
        for row in quality.score_quality(unlabelled_df, model).collect()
    } == {
        1: False,
        2: True,
    }


def test_scores_edge_case_rows(spark):
    docs_df = make_corpus(spark, EDGE_CASE_ROWS)
    results = quality.score_quality(docs_df, quality.train_quality(docs_df)).collect()
    assert collect_ids(results) == collect_ids(EDGE_CASE_ROWS)
    assert collect_ids([row for row in results if row.score == 0]) == [901, 902, 903]
    assert all(0 <= row.score <= 1 for row in results)


def test_empty_input_returns_no_scores(spark):
    docs_df = make_corpus(spark, [])
    assert (
        quality.score_quality(docs_df, quality.train_quality(docs_df)).collect() == []
    )


def test_scores_agree_with_held_out_labels(spark, sample_data):
    results = collect_by_id(queries.quality_scores(spark, sample_data))
    ground_truth = read_table(spark, sample_data, "labels").collect()
    assert (
        np.mean([results[row.doc_id].keep for row in ground_truth if row.quality])
        > 0.97
    )
    assert (
        np.mean([results[row.doc_id].keep for row in ground_truth if not row.quality])
        < 0.15
    )
