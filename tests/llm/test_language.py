"""Test language identification on held-out synthetic texts and against a brute-force reference."""

import random
from collections import Counter

import pytest

from isotherm.llm.language import fit_profiles, identify_languages
from tests.llm.corpora import make_edge_case_rows, sort_rows, make_documents_df
from tests.support import assert_same_rows, make_df

SYLLABLES = {
    "north": "sk ø hj en vi kt rå an".split(),
    "south": "ci ón la ue an ri to es".split(),
    "close to south": "ci ão la ou an ri to nh".split(),
    "east": "ни ко ст ва ой пр".split(),
}


def generate_sentence(rng, lang, n_words):
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )
    return " ".join(words)


@pytest.fixture(scope="module")
def examples():
    rng = random.Random(0)
    rows = [
        (lang, generate_sentence(rng, lang, 60))
        for lang in SYLLABLES
        for _ in range(10)
    ]
    return [
        *rows,
        rows[0],
        (None, "unlabelled"),
        ("north", None),
        ("no letters", "123"),
    ]


def ranked_grams(texts, size):
    counts = Counter()
    for text in texts:
        for word in "".join(
            c.lower()[0] if c.isalpha() else " " for c in text or ""
        ).split():
            counts.update(word)
            for n in (2, 3):
                counts.update(f" {word} "[i : i + n] for i in range(len(word) + 3 - n))
    return sorted(counts, key=lambda gram: (-counts[gram], len(gram), gram))[:size]


def test_identifies_language_of_held_out_texts(spark, examples):
    profiles = fit_profiles(make_df(spark, "lang string, text string", examples))
    rng = random.Random(1)
    expected = list(SYLLABLES) * 25
    rows = [
        (n, generate_sentence(rng, lang, 12).upper()) for n, lang in enumerate(expected)
    ]
    result = identify_languages(make_documents_df(spark, rows), profiles)
    assert [row.lang_pred for row in sorted(result.collect())] == expected


def test_distances_match_brute_force_on_edge_cases(spark, examples):
    profiles = {
        lang: ranked_grams([text for label, text in examples if label == lang], 90)
        for lang in SYLLABLES
    }
    expected = []
    for doc_id, text in make_edge_case_rows():
        ngrams = ranked_grams([text], 40)
        distance, lang = min(
            (
                sum(
                    abs(profile.index(g) - n) if g in profile else 90
                    for n, g in enumerate(ngrams)
                ),
                lang,
            )
            for lang, profile in profiles.items()
        )
        prediction = (
            (lang, 1 - distance / (90 * len(ngrams))) if ngrams else ("und", 0.0)
        )
        expected.append((doc_id, *prediction))
    fitted_profiles = fit_profiles(
        make_df(spark, "lang string, text string", examples), size=90
    )
    result = identify_languages(
        make_documents_df(spark, make_edge_case_rows()), fitted_profiles, text_grams=40
    )
    assert_same_rows(map(tuple, result.collect()), expected)


def test_language_is_undetermined_without_training_data(spark):
    profiles = fit_profiles(make_df(spark, "lang string, text string", []))
    result = identify_languages(make_documents_df(spark, [(1, "words")]), profiles)
    assert sort_rows(result.collect()) == [(1, "und", 0.0)]
