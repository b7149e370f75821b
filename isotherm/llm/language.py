"""Language identification by rank-order profiles of letter n-grams (Cavnar and Trenkle, 1994).

A profile ranks the most frequent n-grams of one to three letters, counting word boundaries as
letters. Each text is assigned the language whose profile has the smallest out-of-place distance.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isotherm.llm.arrays import (
    find_in_sorted,
    flatten_letters,
    batch_by_size,
    lengths_to_offsets,
    concat_ranges,
)
from isotherm.llm.rows import text_or_empty, select_text_columns
from isotherm.llm.tasks import Batches, iter_chunks, map_batches, make_text_udf

UNDETERMINED = "und"

_LETTER_BITS = 21
_LETTERS_PER_STEP = 1 << 17
_COUNTS_PER_BATCH = 1 << 19


class Profiles(NamedTuple):
    """An inverted index from sorted n-grams to their languages and their rank in each."""

    languages: list[str]
    size: int
    grams: np.ndarray
    offsets: np.ndarray
    language: np.ndarray
    rank: np.ndarray

    def distances(self, ranked_grams: np.ndarray) -> np.ndarray:
        """Return the out-of-place distance to each language. A missing n-gram costs ``size``."""
        text_ranks, gram_ids = find_in_sorted(self.grams, ranked_grams)
        counts = self.offsets[gram_ids + 1] - self.offsets[gram_ids]
        entries = concat_ranges(self.offsets[gram_ids], counts)
        similarity = self.size - np.abs(
            self.rank[entries] - np.repeat(text_ranks, counts)
        )
        similarity = np.bincount(
            self.language[entries], similarity, len(self.languages)
        )
        return len(ranked_grams) * self.size - similarity


def fit_profiles(examples: DataFrame, size: int = 1000) -> Profiles:
    """Fit a profile of the ``size`` most frequent n-grams per ``lang``, using each full ``text``.

    Ties are broken by length, shortest first, then by code point. Rows with a null language or
    no letters are ignored, and duplicate rows are counted each time.
    """
    labelled = examples.select(
        F.col("lang").cast("string"), text_or_empty(examples).alias("text")
    )
    counts = map_batches(
        labelled.dropna(), _count_grams_by_language, "lang string, gram long, n long"
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    ranked = (
        counts.groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .withColumn("rank", rank)
    )
    table = ranked.filter(F.col("rank") <= size).toArrow().sort_by("gram")
    languages = sorted(table["lang"].unique().to_pylist())
    language_ids = pc.index_in(
        table["lang"], value_set=pa.array(languages, pa.string())
    ).to_numpy()
    grams, counts = np.unique(table["gram"].to_numpy(), return_counts=True)
    ranks = table["rank"].to_numpy() - 1
    return Profiles(
        languages, size, grams, lengths_to_offsets(counts), language_ids, ranks
    )


def identify_languages(
    docs: DataFrame, profiles: Profiles, text_grams: int = 400
) -> DataFrame:
    """Return ``doc_id, lang_pred, score`` for each row, based on its top ``text_grams`` n-grams.

    The score ranges from 0 (no n-gram is in the profile) to 1 (the ranks match exactly). Ties go
    to the first language by name. The result is ``und`` with score 0 if the text is null or has no
    letters, or if there are no profiles. Each row's result depends only on its own text, even if
    its id is null or duplicated.
    """
    broadcast_profiles = docs.sparkSession.sparkContext.broadcast(profiles)

    def predict(batch: pa.Array) -> pa.Array:
        letters, offsets = flatten_letters(batch)
        texts = np.split(letters, offsets[1:-1])
        predictions = [
            _predict_language(text, broadcast_profiles.value, text_grams)
            for text in texts
        ]
        return pa.array(
            predictions, pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
        )

    predict_udf = make_text_udf(
        docs.sparkSession, predict, "lang_pred string, score double"
    )
    return (
        select_text_columns(docs)
        .select("doc_id", predict_udf("text").alias("guess"))
        .select("doc_id", "guess.*")
    )


def count_grams(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams of 0-delimited words, packed into integers, and their counts."""
    starts = range(0, len(letters) - 1, _LETTERS_PER_STEP)
    partials = [
        _count_section(letters[start : start + _LETTERS_PER_STEP + 2])
        for start in starts
    ]
    if len(partials) == 1:
        return partials[0]
    grams, counts = map(np.concatenate, zip(*partials))
    grams, inverse = np.unique(grams, return_inverse=True)
    return grams, np.bincount(inverse, counts).astype(np.int64)


def _count_section(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Count the n-grams around each letter. The first and last elements are only context."""
    positions = np.flatnonzero(letters[1:-1])
    code_points = np.maximum(letters, ord(" ")).astype(np.int64)
    before, letter, after = (code_points[shift:].take(positions) for shift in range(3))
    bigrams = before << _LETTER_BITS | letter
    word_end_bigrams = letter[after == ord(" ")] << _LETTER_BITS | ord(" ")
    grams = np.concatenate(
        [letter, bigrams, word_end_bigrams, bigrams << _LETTER_BITS | after]
    )
    return np.unique(grams, return_counts=True)


def _predict_language(
    letters: np.ndarray, profiles: Profiles, text_grams: int
) -> tuple[str, float]:
    grams, counts = count_grams(letters)
    if not len(grams) or not profiles.languages:
        return UNDETERMINED, 0.0
    ranked_grams = grams[
        np.argsort(-counts, kind="stable")[: min(text_grams, profiles.size)]
    ]
    distances = profiles.distances(ranked_grams)
    best = distances.argmin()
    return profiles.languages[best], 1 - distances[best] / (
        len(ranked_grams) * profiles.size
    )


def _count_grams_by_language(batches: Batches) -> Batches:
    columns = ["lang", "gram", "n"]

    def iter_chunk_counts() -> Batches:
        for chunk in iter_chunks(batches):
            for lang in chunk["lang"].unique():
                letters, _ = flatten_letters(
                    chunk["text"].filter(pc.equal(chunk["lang"], lang))
                )
                grams, counts = count_grams(letters)
                yield pa.record_batch(
                    [pa.repeat(lang, len(grams)), grams, counts], columns
                )

    for partials in batch_by_size(iter_chunk_counts(), _COUNTS_PER_BATCH):
        groups = pa.Table.from_batches(partials).group_by(
            ["lang", "gram"], use_threads=False
        )
        yield from groups.aggregate([("n", "sum")]).rename_columns(
            {"n_sum": "n"}
        ).to_batches()
