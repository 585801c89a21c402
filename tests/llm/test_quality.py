"""Test that the label model recovers labeller accuracies and the scorer matches hand labels."""

from random import Random

import numpy as np
import pytest

from playtally.llm.label_model import ABSTAIN, GOOD, JUNK, fit_label_model
from playtally.llm.quality import fit_quality_model
from playtally.llm.queries import read_table
from tests.llm.corpus import make_documents_df, generate_prose
from tests.support import assert_rows_equal


@pytest.fixture(scope="module")
def model(spark, medium):
    return fit_quality_model(
        read_table(spark, medium, "documents"), max_training_rows=600
    )


def test_label_model_recovers_accuracies_from_votes_alone():
    rng = np.random.default_rng(0)
    good_accuracy = np.array([0.98, 0.9, 0.8, 0.95, 0.5])
    junk_accuracy = np.array([0.6, 0.9, 0.7, 0.4, 0.5])
    true_labels = np.where(rng.random((50_000, 1)) < 0.7, GOOD, JUNK)
    is_correct = rng.random((50_000, 5)) < np.where(
        true_labels == GOOD, good_accuracy, junk_accuracy
    )
    votes = np.where(
        rng.random((50_000, 5)) < 0.2,
        ABSTAIN,
        np.where(is_correct, true_labels, -true_labels),
    )
    label_model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert label_model.good_share == pytest.approx(0.7, abs=0.02)
    assert label_model.accuracy_on_good == pytest.approx(good_accuracy, abs=0.02)
    assert label_model.accuracy_on_junk == pytest.approx(junk_accuracy, abs=0.02)
    is_good = true_labels[:, 0] == GOOD
    majority_vote_accuracy = np.mean((votes.sum(axis=1) >= 0) == is_good)
    assert (
        np.mean((label_model.posterior(votes) > 0.5) == is_good)
        > majority_vote_accuracy
    )


def test_scorer_matches_hand_labels_on_held_out_corpus(spark, model, large):
    scores_df = model.score(read_table(spark, large, "documents"))
    labelled_rows = scores_df.join(
        read_table(spark, large, "labels"), "doc_id"
    ).collect()
    assert np.mean([row.keep for row in labelled_rows if row.quality]) > 0.99
    assert np.mean([row.keep for row in labelled_rows if not row.quality]) < 0.03


def test_handles_edge_case_rows(spark, model):
    good_text = generate_prose(Random(1), 20)
    long_text = generate_prose(Random(2), 20_000)
    # Synthetic low-quality text.
    junk_text = good_text.replace(" ", "### ")
    cases = [
        (1, good_text, True),
        (1, good_text, True),
        (None, good_text, True),
        (2, junk_text, False),
        (3, long_text, True),
        (4, good_text + "\nRead more." * 500, True),
        (5, None, False),
        (6, "", False),
        (7, " \n", False),
    ]
    docs_df = make_documents_df(spark, [case[:2] for case in cases])
    assert_rows_equal(model.score(docs_df).drop("score"), [case[::2] for case in cases])
    assert model.score(docs_df, threshold=0).filter("NOT keep").isEmpty()
    filtered_df = model.keep(docs_df)
    assert filtered_df.columns == docs_df.columns and filtered_df.count() == 5


def test_keeps_all_documents_in_clean_corpus(spark):
    rng = Random(3)
    docs_df = make_documents_df(
        spark, [(n, generate_prose(rng, rng.randint(1, 30))) for n in range(300)]
    )
    assert fit_quality_model(docs_df).keep(docs_df).count() == 300


def test_model_fitted_on_empty_table_keeps_all_text(spark):
    untrained_model = fit_quality_model(make_documents_df(spark, []))
    assert untrained_model.score(make_documents_df(spark, [])).collect() == []
    assert_rows_equal(
        untrained_model.score(make_documents_df(spark, [(1, "any")])), [(1, 1.0, True)]
    )
