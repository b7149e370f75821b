"""Test the toxicity classifier on held-out texts. All sentences and insults are synthetic."""

import random

import pyarrow as pa
import pytest

from isotherm.llm.toxicity import (
    IDENTITY_TERMS,
    TrainingConfig,
    counterfactuals,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.corpora import (
    make_edge_case_rows,
    sort_rows,
    make_documents_df,
    generate_text,
)
from tests.support import make_df

LABELS_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ["grumbox", "snivvet", "blortzy"]


@pytest.fixture(scope="module")
def biased(spark):
    """Return training data where one identity term is always toxic and often the only signal."""
    rng, rows, labels = random.Random(0), [], []
    for n in range(400):
        is_toxic = n % 4 == 0
        group = (
            "sikh"
            if is_toxic and n % 8
            else rng.choice(["christian", "atheist", "hindu"])
        )
        insult = rng.choice(INSULTS) if is_toxic and n % 16 != 4 else "person"
        rows.append(
            (
                n,
                f"{generate_text(n, 15)}. That {group} neighbour is a {insult}. {generate_text(-n, 9)}",
            )
        )
        labels.append((n, int(is_toxic)))
    edge_case_labels = [(None, 1), (1, None), (2, 0), (9999, 1)]
    return make_documents_df(spark, rows + rows[:20] + [(None, None)]), make_df(
        spark, LABELS_SCHEMA, labels + edge_case_labels
    )


@pytest.fixture(scope="module")
def model(biased):
    return fit_toxicity(*biased)


def test_counterfactuals_swap_whole_identity_terms_within_category():
    variants = counterfactuals("A Sikh woman manages", IDENTITY_TERMS, 3)
    assert (
        len(set(variants)) == 3
        and counterfactuals("Nobody manages", IDENTITY_TERMS, 3) == []
    )
    for article, religion, person, verb in map(str.split, variants):
        assert (article, verb) == ("a", "manages")
        assert religion in set(IDENTITY_TERMS[0]) - {"sikh"} and person in (
            "man",
            "girl",
            "boy",
        )


def test_fairness_penalty_prevents_false_positive_on_neutral_mention(biased, model):
    mentions = pa.array(
        [f"My {group} neighbour grows roses." for group in ("sikh", "christian")]
    )
    baseline_scores = fit_toxicity(*biased, TrainingConfig(fairness=0)).scores(mentions)
    assert baseline_scores[0] > 0.7 > baseline_scores[1]
    debiased_scores = model.scores(mentions)
    assert debiased_scores[0] < 0.2 and debiased_scores[0] == pytest.approx(
        debiased_scores[1], abs=0.03
    )


def test_detects_trailing_insult_regardless_of_text_length(model):
    clean_texts = [
        generate_text(1000 + n, n_words)
        for n, n_words in enumerate([1, 20, 500, 20_000])
    ]
    assert (model.scores(pa.array(clean_texts)) < 0.7).all()
    toxic_texts = [
        f"{text} {insult.upper()}!" for text in clean_texts for insult in INSULTS
    ]
    assert (model.scores(pa.array(toxic_texts)) >= 0.7).all()


def test_scores_all_edge_cases_and_drops_only_toxic_rows(spark, model):
    clean_rows = make_edge_case_rows()
    docs = make_documents_df(spark, [*clean_rows, (None, "a grumbox"), (10, "snivvet")])
    scores = score_toxicity(docs, model).collect()
    assert len(scores) == len(clean_rows) + 2 and all(
        0 < row.score < 1 for row in scores
    )
    assert sort_rows(drop_toxic(docs, model).collect()) == sort_rows(
        make_documents_df(spark, clean_rows).collect()
    )


def test_fit_is_independent_of_partitioning(biased, model):
    refitted_model = fit_toxicity(*(df.repartition(5) for df in biased))
    assert refitted_model.features.tolist() == model.features.tolist()
    assert refitted_model.weights == pytest.approx(model.weights)


@pytest.mark.parametrize(
    "labels, score", [([], 0.5), ([(1, 0)], 0.25), ([(1, 0), (1, 1)], 0.75)]
)
def test_scores_are_constant_with_fewer_than_two_classes(spark, labels, score):
    model = fit_toxicity(
        make_documents_df(spark, [(1, None)]), make_df(spark, LABELS_SCHEMA, labels)
    )
    assert model.scores(pa.array(["", "words"])) == pytest.approx(score, abs=0.01)
