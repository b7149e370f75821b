"""A toxicity classifier with counterfactual logit pairing (Garg et al., 2019).

The model is a logistic regression over binary word and character n-gram features. In labelled data
some identity terms appear mostly in abusive text, so a naive fit learns to flag any mention of
them. Each labelled sentence with an identity term is therefore paired with counterfactuals that
name other groups, and the loss penalizes any difference between their logits.

Weights are non-negative and not length-normalized, so adding benign text cannot mask an insult.
"""

import re
import zlib
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.llm.arrays import (
    bounded_slices,
    find_in_sorted,
    flatten_letters,
    find_runs,
    lengths_to_offsets,
    mix64,
)
from isotherm.llm.rows import materialize, text_or_empty, select_text_columns
from isotherm.llm.tasks import Batches, iter_chunks, map_batches, make_text_udf

# Identity terms. Terms on the same line are interchangeable in a sentence.
IDENTITY_TERMS = tuple(
    tuple(line.split())
    for line in (
        "christian muslim jewish hindu buddhist sikh atheist catholic protestant",
        "christians muslims jews hindus buddhists sikhs atheists catholics protestants",
        "gay lesbian bisexual straight queer transgender homosexual heterosexual",
        "black white asian hispanic arab african european indian chinese mexican american",
        "asians arabs africans europeans indians mexicans americans immigrants refugees",
        "woman man girl boy",
        "women men girls boys",
        "female male nonbinary",
        "elderly young teenage deaf blind disabled",
    )
)
GRAM_LETTERS = 4

_BASE = 0x9E3779B97F4A7C15
_FILTER_BITS = 18
_LETTERS_PER_STEP = 1 << 16
_SENTENCE = re.compile(r"[^.!?\n]+")
_WORD = re.compile(r"[^\W\d_]+")


class TrainingConfig(NamedTuple):
    """Training hyperparameters.

    Training samples at most ``max_examples`` labelled documents, by smallest id hash, and selects
    the ``max_features`` features most associated with toxicity whose G statistic exceeds
    ``min_evidence``. The two limits bound driver memory. ``fairness`` weights the squared change in
    a sentence's logit, averaged over its ``swaps`` counterfactuals, relative to one document's log
    loss. ``ridge`` regularizes each weight toward its feature's log-count ratio, so an insult gets
    its full weight even if it never appears on its own in the training data.
    """

    max_examples: int = 20_000
    max_features: int = 4096
    min_evidence: float = 10.83
    fairness: float = 1.0
    swaps: int = 3
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS
    ridge: float = 0.05


class CandidateFeatures(NamedTuple):
    """Sorted feature hashes, their log-count ratios, and a confidence in [0, 1] for each ratio."""

    features: np.ndarray
    ratios: np.ndarray
    trust: np.ndarray


class ToxicityModel(NamedTuple):
    """A fitted logistic model: sorted feature hashes, their weights, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, batch: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        text_idx, feature_idx = _find_present_features(batch, self.features)
        return _sigmoid(
            self.bias + np.bincount(text_idx, self.weights[feature_idx], len(batch))
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the documents labelled 1 or 0 in ``labels`` (``doc_id, toxic``).

    Labels with a null id or value are ignored. Identical texts are deduplicated into one example,
    which is toxic if any of their labels is. With no examples, every text scores 0.5.
    """
    examples = materialize(
        _sample_examples(docs, labels, config.max_examples), "examples"
    )
    candidates = _select_candidate_features(examples, config)
    features = candidates.features

    def featurize(batches: Batches) -> Batches:
        for chunk in iter_chunks(batches):
            changes = [
                list(
                    _counterfactual_changes(
                        text.decode(errors="replace"), features, config
                    )
                )
                for text in chunk["text"].cast(pa.binary()).to_pylist()
            ]
            changes = pa.array(changes, pa.list_(pa.list_(pa.int32())))
            present = _present_feature_lists(chunk["text"], features)
            yield pa.record_batch(
                {"toxic": chunk["toxic"], "has": present, "changes": changes}
            )

    schema = "toxic boolean, has array<int>, changes array<array<int>>"
    featurized = materialize(map_batches(examples, featurize, schema), "features")
    rows = _count_distinct_rows(featurized.select("toxic", "has"))
    pairs = _count_distinct_rows(
        featurized.select(F.explode("changes").alias("change"))
    )
    weights, bias = _fit_coordinate_descent(rows, pairs, candidates, config)
    return ToxicityModel(features[weights > 0], weights[weights > 0], bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id, score`` for each row, with scores in [0, 1].

    A null or empty text scores the same as one with no model features. Each row is scored on its
    own text, whether its id is null, unique or duplicated.
    """
    texts = select_text_columns(docs)
    return texts.select("doc_id", _score_column(texts, model).alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Return the rows that score below the threshold, keeping all columns."""
    return docs.filter(_score_column(docs, model) < threshold)


def counterfactuals(
    sentence: str, groups: Sequence[Sequence[str]], swaps: int
) -> list[str]:
    """Return lowercased variants with identity terms swapped, or ``[]`` if no such term occurs."""
    sentence = sentence.lower()
    words = set(_WORD.findall(sentence))
    matched_groups = [
        group for group in groups if len(group) > 1 and not words.isdisjoint(group)
    ]
    variants = []
    for swap_idx in range(swaps if matched_groups else 0):
        replacements = {}
        for group in matched_groups:
            shift = 1 + (zlib.crc32(sentence.encode()) + swap_idx) % (len(group) - 1)
            replacements.update(zip(group, (*group[shift:], *group[:shift])))
        variants.append(
            _WORD.sub(lambda match: replacements.get(match[0], match[0]), sentence)
        )
    return variants


def _score_column(docs: DataFrame, model: ToxicityModel) -> Column:
    score = make_text_udf(
        docs.sparkSession, lambda batch: pa.array(model.scores(batch)), "double"
    )
    return score(text_or_empty(docs))


def _sample_examples(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    toxic = (F.col("toxic").cast("int") == 1).alias("toxic")
    valid_labels = labels.select(F.col("doc_id").cast("long"), toxic).dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    labelled = select_text_columns(docs).join(F.broadcast(sample), "doc_id")
    return labelled.groupBy("text").agg(F.max("toxic").alias("toxic"))


def _hash_features(batch: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield feature hashes in chunks of bounded size, each with its per-text offsets."""
    letters, offsets = flatten_letters(batch)
    separators = np.flatnonzero(letters == 0)
    for word_slice in bounded_slices(np.diff(separators), _LETTERS_PER_STEP):
        start = separators[word_slice.start]
        stop = separators[word_slice.stop]
        yield from _hash_section(
            letters[start : stop + 1], np.clip(offsets, start, stop) - start
        )


def _hash_section(
    letters: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield word hashes, then n-gram hashes, for a section that starts and ends on a separator."""
    is_letter, size = letters != 0, len(letters)
    # A word's polynomial hash is a difference of prefix sums, rescaled to start at power 0.
    starts, ends, counts = find_runs(is_letter, offsets)
    powers = np.cumprod(np.full(size, _BASE, np.uint64))
    sums = np.cumsum(letters * powers)
    inverse_powers = powers[size - starts] * np.uint64(pow(_BASE, -size, 2**64))
    yield mix64((sums[ends] - sums[starts - 1]) * inverse_powers), lengths_to_offsets(
        counts
    )

    size = max(size - GRAM_LETTERS + 1, 0)
    ngrams = np.ones(size, np.uint64)
    in_word = np.ones(size, bool)
    for shift in range(GRAM_LETTERS):
        ngrams += letters[shift : shift + size]
        ngrams *= np.uint64(_BASE)
        if 0 < shift < GRAM_LETTERS - 1:
            in_word &= is_letter[shift : shift + size]
    positions = np.flatnonzero(in_word)
    yield ngrams[positions], np.searchsorted(positions, offsets)


def _find_present_features(
    batch: pa.Array, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text indices and feature indices of all distinct matches, in ascending order."""
    prefilter = np.zeros(1 << _FILTER_BITS, bool)
    prefilter[features >> (64 - _FILTER_BITS)] = True
    pairs = []
    for hashes, offsets in _hash_features(batch):
        positions = np.flatnonzero(
            prefilter.take((hashes >> (64 - _FILTER_BITS)).view(np.int64))
        )
        found, feature_idx = find_in_sorted(features, hashes[positions])
        pairs.append(
            (np.searchsorted(offsets, positions[found], "right") - 1) << 32
            | feature_idx
        )
    return np.divmod(np.unique(np.concatenate(pairs)), 1 << 32)


def _present_feature_lists(batch: pa.Array, features: np.ndarray) -> pa.Array:
    text_idx, feature_idx = _find_present_features(batch, features)
    offsets = np.searchsorted(text_idx, np.arange(len(batch) + 1))
    return pa.ListArray.from_arrays(offsets, feature_idx.astype(np.int32))


def _count_distinct_rows(df: DataFrame) -> pa.Table:
    """Collect the distinct rows with their ``count``, in an order independent of partitioning."""
    counts = df.groupBy(df.columns).count().withColumn("order", F.xxhash64(*df.columns))
    return counts.toArrow().sort_by("order")


def _select_candidate_features(
    examples: DataFrame, config: TrainingConfig
) -> CandidateFeatures:
    """Select the features that are significantly more frequent in toxic examples (G-test)."""

    def count_features(batches: Batches) -> Batches:
        for chunk in iter_chunks(batches):
            for label in chunk["toxic"].unique():
                texts = chunk["text"].filter(
                    np.asarray(chunk["toxic"]) == label.as_py()
                )
                hashes, counts = np.unique(
                    _distinct_features_per_text(texts), return_counts=True
                )
                columns = [hashes.view(np.int64), counts * label.as_py(), counts]
                yield pa.record_batch(columns, ["feature", "toxic", "n"])

    def log_likelihood(toxic: Column, n: Column) -> Column:
        return sum(
            F.when(k > 0, k * F.log(k / n)).otherwise(0) for k in (toxic, n - toxic)
        )

    n_toxic, total = map(F.lit, examples.agg(F.count_if("toxic"), F.count("*")).first())
    counts = map_batches(
        examples, count_features, "feature long, toxic long, n long"
    ).groupBy("feature")
    counts = counts.agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n"))
    toxic, n = F.col("toxic"), F.col("n")
    alt_log_likelihood = log_likelihood(toxic, n) + log_likelihood(
        n_toxic - toxic, total - n
    )
    g_stat = 2 * (alt_log_likelihood - log_likelihood(n_toxic, total))
    ratio = F.log((toxic + 0.5) / (n_toxic + 1)) - F.log(
        (n - toxic + 0.5) / (total - n_toxic + 1)
    )
    top_features = (
        counts.filter((toxic * total > n * n_toxic) & (g_stat > config.min_evidence))
        .orderBy(g_stat.desc(), "feature")
        .limit(config.max_features)
        .select("feature", ratio.alias("ratio"), g_stat.alias("evidence"))
    )
    features, ratios, g_stat = (
        column.to_numpy() for column in top_features.toArrow().columns
    )
    order = np.argsort(features := features.view(np.uint64))
    return CandidateFeatures(
        features[order], ratios[order], 1 - config.min_evidence / g_stat[order]
    )


def _distinct_features_per_text(batch: pa.Array) -> np.ndarray:
    """Return the feature hashes, deduplicated within each text and concatenated in text order."""
    parts = [[np.empty(0, np.uint64)] for _ in range(len(batch))]
    for hashes, offsets in _hash_features(batch):
        for text_idx in np.flatnonzero(np.diff(offsets)):
            parts[text_idx].append(
                _distinct(hashes[offsets[text_idx] : offsets[text_idx + 1]])
            )
    return np.concatenate(
        [_distinct(np.concatenate(text_parts)) for text_parts in parts]
    )


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.append(values[:1], values[1:][values[1:] != values[:-1]])


def _counterfactual_changes(
    text: str, features: np.ndarray, config: TrainingConfig
) -> Iterator[list[int]]:
    """Yield the feature indices each counterfactual adds and, as ``~index``, those it removes."""
    groups = config.identity_terms
    words = set(_WORD.findall(text.lower()))
    if all(map(words.isdisjoint, groups)):
        return
    for sentence in _SENTENCE.findall(text):
        if variants := counterfactuals(sentence, groups, config.swaps):
            present = _present_feature_lists(pa.array([sentence, *variants]), features)
            original, *variant_sets = map(set, present.to_pylist())
            for variant in variant_sets:
                if variant != original:
                    yield sorted(
                        [*(variant - original), *(~idx for idx in original - variant)]
                    )


def _fit_coordinate_descent(
    rows: pa.Table,
    pairs: pa.Table,
    candidates: CandidateFeatures,
    config: TrainingConfig,
) -> tuple[np.ndarray, float]:
    """Minimize the penalized log loss with coordinate-wise Newton steps until convergence.

    ``rows`` has columns ``toxic, has, count`` and ``pairs`` has ``change, count``. A featureless
    pseudo-example of weight 0.5 in each class keeps the bias finite.
    """
    n_features = len(candidates.features)
    labels = np.append(rows["toxic"], [1.0, 0.0])
    counts = np.append(rows["count"], [0.5, 0.5])
    # Treat the bias as an extra, unpenalized feature that is present in every example.
    row_index = _build_inverted_index(rows["has"]) | {
        n_features: np.arange(len(labels))
    }
    pair_index = _build_inverted_index(pairs["change"])
    priors = np.append(candidates.ratios * candidates.trust, 0)
    ridge_penalties = np.append(config.ridge / candidates.trust, 0)
    pair_weights = pairs["count"].to_numpy() * config.fairness / max(config.swaps, 1)
    weights = np.zeros(n_features + 1)
    logits = np.zeros(len(labels))
    gaps = np.zeros(len(pairs))

    def update_weight(feature: int) -> float:
        """Update one weight with a backtracking line search and return the decrease in loss."""
        row_ids = row_index[feature]
        old_weight = weights[feature]
        added = pair_index[feature]
        removed = pair_index[~feature]
        pair_ids = np.append(added, removed)
        signs = np.repeat([1, -1], [len(added), len(removed)])
        ridge = ridge_penalties[feature]
        deviation = old_weight - priors[feature]
        lower_bound = 0 if feature < n_features else -np.inf
        z = logits[row_ids]
        y = labels[row_ids]
        n = counts[row_ids]
        gap = gaps[pair_ids]
        pair_weight = pair_weights[pair_ids]

        def loss(step: float) -> float:
            log_loss = n @ (np.logaddexp(0, z + step) - y * (z + step))
            return (
                log_loss
                + ridge * (deviation + step) ** 2 / 2
                + pair_weight @ (gap + signs * step) ** 2
            )

        p = _sigmoid(z)
        gradient = n @ (p - y) + ridge * deviation + 2 * pair_weight @ (signs * gap)
        hessian = n @ (p * (1 - p)) + ridge + 2 * pair_weight.sum() + 1e-12
        step = max(np.clip(-gradient / hessian, -1, 1), lower_bound - old_weight)
        while abs(step) > 1e-6:
            if (improvement := loss(0) - loss(step)) > 0:
                weights[feature] += step
                logits[row_ids] += step
                gaps[pair_ids] += signs * step
                return improvement
            step /= 2
        return 0

    while sum(map(update_weight, reversed(range(n_features + 1)))) > 1e-3:
        pass
    return weights[:-1], float(weights[-1])


def _build_inverted_index(lists: pa.ChunkedArray) -> defaultdict[int, np.ndarray]:
    """Map each value to the indices of the lists that contain it, defaulting to an empty array."""
    values = pc.list_flatten(lists).to_numpy()
    list_ids = np.repeat(
        np.arange(len(lists), dtype=np.int32), pc.list_value_length(lists)
    )
    distinct, counts = np.unique(values, return_counts=True)
    postings = np.split(list_ids[np.argsort(values, kind="stable")], np.cumsum(counts))
    return defaultdict(lambda: list_ids[:0], zip(distinct.tolist(), postings))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
