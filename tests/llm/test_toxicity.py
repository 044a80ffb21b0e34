"""Tests for labelling functions, the label model and the toxicity classifier. All abusive texts are synthetic."""

import random

import numpy as np
import pytest

from tests.llm.corpus import documents, random_text
from tests.support import create_df
from vidlake.llm.label_model import fit_label_model
from vidlake.llm.terms import select_discriminative_terms
from vidlake.llm.toxicity import train_toxicity_model, score_toxicity
from vidlake.llm.voters import ENGLISH_LABELLING_FUNCTIONS

LABEL_SCHEMA = "doc_id BIGINT, toxic INT"


def simulated_votes(n_docs=50_000):
    """Simulate labelling functions: 0 to 3 are independent given the label, 4 is a noisy copy of 3, and 5 is noise."""
    rng = np.random.default_rng(2)
    labels = rng.random(n_docs) < 0.2
    rates = np.array([[0.02, 0.05, 0.01, 0.2, 0, 0.3], [0.8, 0.7, 0.5, 0.6, 0, 0.3]])
    votes = (rng.random((n_docs, 6)) < rates[labels.astype(int)]).astype(int)
    votes[:, 4] = votes[:, 3] ^ (rng.random(n_docs) < 0.02)
    return votes, rates


def score_texts(spark, model, texts):
    return [
        row.score
        for row in score_toxicity(documents(spark, texts), model)
        .orderBy("doc_id")
        .collect()
    ]


def test_accuracies_and_correlations_are_recovered_without_labels():
    votes, rates = simulated_votes()
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(patterns, counts, np.full(len(patterns), np.nan))
    assert model.priors[1] == pytest.approx(0.2, abs=0.02)
    assert model.parents[4] == 3 or model.parents[3] == 4
    independent = [0, 1, 2, 5]
    assert np.allclose(
        model.rates[:, independent].mean(axis=2), rates[:, independent], atol=0.05
    )
    correlated_posterior, independent_posterior = model.posteriors(
        np.array([[0, 0, 0, 1, 1, 1], [1, 1, 0, 0, 0, 0]])
    )
    assert correlated_posterior < 0.1 and independent_posterior > 0.9


def test_gold_labels_override_labelling_function_false_positives():
    votes = np.array([[0, 0], [1, 0], [0, 1]] * 2)
    model = fit_label_model(
        votes, np.array([80, 10, 10, 8e9, 1e9, 1e9]), np.array([0, 1, 0, *[np.nan] * 3])
    )
    assert model.posteriors(votes[:3]).round().tolist() == [0, 1, 0]


def test_labelling_functions_match_whole_words_stems_and_patterns(spark):
    names = np.array(
        [
            lf.name
            for lf in [
                *ENGLISH_LABELLING_FUNCTIONS.lexicons,
                *ENGLISH_LABELLING_FUNCTIONS.patterns,
            ]
        ]
    )
    texts = [
        "¡IDIOTIC!",
        "an oxymoron in a trashcan",
        "shut up, loser",
        "BUY!! f**k",
        None,
    ]
    votes = (
        documents(spark, texts)
        .orderBy("doc_id")
        .select(ENGLISH_LABELLING_FUNCTIONS.votes("text"))
        .toArrow()[0]
        .to_numpy()
    )
    matches = [
        set(names[row == 1]) for row in ENGLISH_LABELLING_FUNCTIONS.vote_matrix(votes)
    ]
    assert matches == [
        {"stupidity"},
        set(),
        {"contempt", "dismissal"},
        {"shouting", "masked swearing"},
        set(),
    ]


def test_term_selection_ignores_benign_words_in_duplicated_toxic_text(spark):
    rng = random.Random(15)
    rows = [
        (f"{random_text(rng, 30)} zorg{random_text(rng, 1)}", True) for _ in range(60)
    ]
    rows += [(f"an innocent umbrella zorgab {n}", True) for n in range(500)]
    rows += [(f"{random_text(rng, 30)} zoo zorro", False) for _ in range(600)]
    assert select_discriminative_terms(
        create_df(spark, rows, "text STRING, is_positive BOOLEAN"), 12, 40, limit=100
    ) == [" zorg"]


def test_classifier_learns_out_of_lexicon_terms_without_labels(spark):
    rng = random.Random(16)
    insults = ["idiot", "loser", "scum", "stupid", "pathetic"]
    toxic_texts = [
        f"{random_text(rng, 40)} zorblat {' '.join(rng.sample(insults, 2))}"
        for _ in range(100)
    ]
    model = train_toxicity_model(
        documents(spark, toxic_texts + [random_text(rng, 40) for _ in range(700)]),
        create_df(spark, [], LABEL_SCHEMA),
    )
    new_term_score, clean_score, empty_score, null_score = score_texts(
        spark,
        model,
        [f"zorblat {random_text(rng, 40)} zorblat", random_text(rng, 40), "", None],
    )
    assert (
        new_term_score > 0.7 and clean_score < 0.05 and empty_score == null_score < 0.1
    )


def test_learns_new_language_from_few_labels_and_detects_toxicity_at_end_of_long_text(
    spark,
):
    rng = random.Random(17)

    def make_toxic_text():
        return " ".join(
            f"{random_text(rng, 15)} grüx{random_text(rng, 1)}" for _ in range(3)
        )

    docs_df = documents(
        spark,
        [
            make_toxic_text() if n % 8 == 0 else random_text(rng, rng.randint(5, 200))
            for n in range(1600)
        ],
    )
    labels_df = create_df(
        spark, [(n, int(n % 8 == 0)) for n in range(300)], LABEL_SCHEMA
    )
    model, repartitioned_model = (
        train_toxicity_model(df, labels_df, examples_per_class=250)
        for df in (docs_df, docs_df.repartition(3))
    )
    texts = [
        make_toxic_text(),
        random_text(rng, 20_000) + " ".join(make_toxic_text() for _ in range(9)),
        random_text(rng, 20_000),
    ]
    short_score, long_score, clean_score = score_texts(spark, model, texts)
    assert short_score > 0.9 and long_score > 0.9 and clean_score < 0.1
    assert np.array_equal(model.weights, repartitioned_model.weights)
