"""Test that models give the same results after saving and loading. The insult is fictional."""

import pytest

from isotherm.llm.language import Profiles, fit_profiles, identify_languages
from isotherm.llm.model_files import read_model, write_model
from isotherm.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tests.llm.corpora import sort_rows, make_documents_df, generate_text
from tests.support import make_df


def test_toxicity_model_round_trip_preserves_scores(spark, tmp_path):
    docs = make_documents_df(
        spark, [(n, generate_text(n, 9) + " grumbox" * (n % 2)) for n in range(40)]
    )
    labels = make_df(spark, "doc_id bigint, toxic int", [(n, n % 2) for n in range(40)])
    model = fit_toxicity(docs, labels)
    path = f"{tmp_path}/toxicity.npz"
    write_model(spark, model, path)
    scores = sort_rows(
        score_toxicity(docs, read_model(spark, ToxicityModel, path)).collect()
    )
    assert scores == sort_rows(score_toxicity(docs, model).collect())
    assert all((score >= 0.7) == doc_id % 2 for doc_id, score in scores)
    with pytest.raises(FileExistsError):
        write_model(spark, model, path)
    with pytest.raises(ValueError, match="Profiles"):
        read_model(spark, Profiles, path)


@pytest.mark.parametrize(
    "lessons, expected",
    [
        ([("en", "the weather"), ("de", "schönes Wetter")], ["en", "de"]),
        ([], ["und", "und"]),
    ],
)
def test_language_profiles_round_trip_preserves_predictions(
    spark, tmp_path, lessons, expected
):
    docs = make_documents_df(spark, [(1, "the"), (2, "schön")])
    path = f"{tmp_path}/profiles.npz"
    profiles = fit_profiles(make_df(spark, "lang string, text string", lessons))
    write_model(spark, profiles, path)
    predictions = sort_rows(
        identify_languages(docs, read_model(spark, Profiles, path)).collect()
    )
    assert predictions == sort_rows(identify_languages(docs, profiles).collect())
    assert [language for _, language, _ in predictions] == expected
