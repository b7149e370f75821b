"""Tokenize texts using a tokenizer file from the ``tokenizers`` library.

Most words in a corpus are repeats. If a tokenizer's tokens never cross word boundaries, texts are
split into words and only those missing from the worker's cache are passed to the library. The token
ids are the same as when encoding the whole text, with special token strings encoded as the
corresponding special tokens.
"""

import json
import os
from collections.abc import Callable, Iterable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from isotherm.llm.arrays import (
    binary_array,
    make_byte_matcher,
    find_in_sorted,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
)
from isotherm.llm.tasks import get_or_create_cached

ID_TYPE = np.dtype("<u4")
CHUNK_BYTES = 3 << 20
REMEMBERED_BYTES = 80 << 20

Encode = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

_WORDS_PER_CALL = 64

# Normalizer and pre-tokenizer steps whose tokens never depend on text across a ``word_starts`` boundary.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLITTERS = (
    {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
_WITHIN_WORDS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "use_regex": False, "add_prefix_space": False},
)

_is_blank = make_byte_matcher(b" \n")
_is_alphanumeric = make_byte_matcher(
    value for value in range(128) if chr(value).isalnum()
)
_is_punctuation = make_byte_matcher(b",.;:!?")
# Leading UTF-8 bytes of characters that cannot be whitespace.
_starts_visible = make_byte_matcher(
    [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


def text_encoder(spark: SparkSession, tokenizer_path: str, end_id: int) -> Encode:
    """Wrap :meth:`Encoder.encode` for tasks, broadcasting the tokenizer so they need no file access."""
    broadcast_json = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )

    def create_encoder() -> Encoder:
        # Avoid oversubscription: Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        return Encoder(broadcast_json.value)

    return lambda texts: get_or_create_cached("encoder", create_encoder).encode(
        texts, end_id
    )


def word_starts(content: bytes, offsets: np.ndarray) -> np.ndarray:
    """Return safe split offsets: before a word's leading whitespace and its trailing punctuation."""
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[:-2] = _is_blank(content)[:-1] & _starts_visible(content)[1:]
    is_boundary[1:-1] |= _is_alphanumeric(content)[:-1] & _is_punctuation(content)[1:]
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


class WordCache:
    """Cache of token ids by word, stored in flat arrays in insertion order and indexed by hash."""

    def __init__(self):
        self.ids = np.empty(0, ID_TYPE)
        self.offsets = np.zeros(1, np.int64)
        self._words = pa.array([], pa.binary())
        self._hashes = np.empty(0, np.int64)
        self._numbers = np.empty(0, np.int32)

    def recall(
        self, words: pa.Array, encode_fn: Callable[[np.ndarray], tuple]
    ) -> np.ndarray:
        """Return the cache slots of distinct words; ``encode_fn`` gives ids and lengths for misses."""
        self._make_room()
        word_bytes = words.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(hash, word_bytes), np.int64, len(words))
        order = np.argsort(hashes)
        slots = np.full(len(words), -1)
        hits, positions = find_in_sorted(self._hashes, hashes[order])
        hits = order[hits]
        hit_slots = self._numbers[positions]
        is_match = np.asarray(pc.equal(words.take(hits), self._words.take(hit_slots)))
        slots[hits[is_match]] = hit_slots[is_match]

        misses = order[slots[order] < 0]
        slots[misses] = len(self._words) + np.arange(len(misses))
        ids, lengths = encode_fn(word_bytes[misses])
        self.offsets = np.concatenate(
            [self.offsets, len(self.ids) + np.cumsum(lengths)]
        )
        self.ids = np.concatenate([self.ids, ids])
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        positions = np.searchsorted(self._hashes, hashes[misses])
        self._hashes = np.insert(self._hashes, positions, hashes[misses])
        self._numbers = np.insert(self._numbers, positions, slots[misses])
        return slots

    def _make_room(self) -> None:
        """Evict the newest words to fit ``REMEMBERED_BYTES``, since frequent words tend to come first."""
        while sum(array.nbytes for array in vars(self).values()) > REMEMBERED_BYTES:
            self._words = self._words[: len(self._words) * 3 // 4]
            self.offsets = self.offsets[: len(self._words) + 1]
            self.ids = self.ids[: self.offsets[-1]]
            is_retained = self._numbers < len(self._words)
            self._hashes, self._numbers = (
                self._hashes[is_retained],
                self._numbers[is_retained],
            )


class Encoder:
    """Batch tokenizer that encodes word by word (``by_word``) when that yields the same token ids."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self.by_word = _supports_word_encoding(config)
        # Word boundaries are marked by a suffix on the last token or leading whitespace on the first.
        self._suffix = config["model"].get("end_of_word_suffix")
        vocabulary = self._tokenizer.get_vocab()
        self._is_marked = np.zeros(max(vocabulary.values()) + 1, bool)
        self._is_marked[list(vocabulary.values())] = [
            (
                token.endswith(self._suffix)
                if self._suffix
                else token.startswith(("Ġ", "Ċ"))
            )
            for token in vocabulary
        ]
        self._memory = WordCache()

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and per-text offsets."""
        content, offsets = flatten_bytes(texts)
        if self.by_word:
            word_bounds = word_starts(content, offsets)
            words = binary_array(content, word_bounds).dictionary_encode()
            cache = self._memory
            indices = words.indices.to_numpy()
            slots = cache.recall(words.dictionary, self._encode_words)
            starts = cache.offsets[slots]
            lengths = (cache.offsets[slots + 1] - starts).take(indices)
            ids = cache.ids.take(concat_ranges(starts.take(indices), lengths))
            offsets = lengths_to_offsets(lengths)[np.searchsorted(word_bounds, offsets)]
        else:
            ids, lengths = self._encode_apart(
                _decode_texts(binary_array(content, offsets).to_pylist())
            )
            offsets = lengths_to_offsets(lengths)
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _encode_words(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        strings = np.array(_decode_texts(words), object)
        is_batchable = np.array(
            [word[0] in " \n" and word[1:].isalpha() for word in strings], bool
        )
        batches = np.split(
            strings[is_batchable],
            range(_WORDS_PER_CALL, is_batchable.sum(), _WORDS_PER_CALL),
        )
        parts = [
            *map(self._encode_joined, batches),
            self._encode_apart(strings[~is_batchable]),
        ]
        ids, lengths = map(np.concatenate, zip(*parts))
        order = (
            np.where(
                is_batchable,
                np.cumsum(is_batchable),
                is_batchable.sum() + np.cumsum(~is_batchable),
            )
            - 1
        )
        return (
            ids[concat_ranges(lengths_to_offsets(lengths)[order], lengths[order])],
            lengths[order],
        )

    def _encode_apart(self, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = list(map(self._run, texts))
        ids = np.fromiter(chain.from_iterable(encoded), ID_TYPE)
        return ids, np.fromiter(map(len, encoded), np.int64)

    def _encode_joined(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode whitespace-prefixed alphabetic words in a single tokenizer call.

        Falls back to encoding them individually unless there is one boundary token per word.
        """
        ids = np.array(self._run("".join(words)), ID_TYPE)
        marker_indices = np.flatnonzero(self._is_marked[ids])
        if len(marker_indices) != len(words):
            return self._encode_apart(words)
        bounds = (
            np.append(0, marker_indices + 1)
            if self._suffix
            else np.append(marker_indices, len(ids))
        )
        return ids, bounds[1:] - bounds[:-1]

    def _run(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


def _decode_texts(texts: Iterable[bytes]) -> list[str]:
    return [text.decode(errors="replace") for text in texts]


def _supports_word_encoding(config: dict) -> bool:
    def get_steps(section: str, sequence_key: str) -> list[dict]:
        step = config.get(section)
        return step.get(sequence_key, [step]) if step else []

    def matches_any(step: dict, specs: tuple[dict, ...]) -> bool:
        return any(
            all(step.get(key) == value for key, value in spec.items()) for spec in specs
        )

    def is_single_word(token: dict) -> bool:
        content = token["content"].encode()
        has_no_flags = not any(
            map(token.get, ("lstrip", "rstrip", "single_word", "normalized"))
        )
        return (
            has_no_flags and not (_is_blank(content) | _is_punctuation(content)).any()
        )

    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    other_steps = get_steps("normalizer", "normalizers") + pre_tokenizers[1:]
    return (
        any(matches_any(step, _WORD_SPLITTERS) for step in pre_tokenizers[:1])
        and all(matches_any(step, _WITHIN_WORDS) for step in other_steps)
        and all(map(is_single_word, config.get("added_tokens", ())))
        and not config.get("post_processor")
        and not config["model"].get("dropout")
    )
