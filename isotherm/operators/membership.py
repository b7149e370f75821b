"""Filter a large table by a key set of any size without shuffling most of its rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.operators.layout import hint_shuffle_join
from isotherm.sources.scratch import fits_broadcast

MAX_FILTER_WORDS = 1 << 22

_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4


class KeyBloomFilter:
    """A Bloom filter of materialized keys, as a table of at most ``MAX_FILTER_WORDS`` 64-bit words.

    There are no false negatives. The false positive rate grows with the number of keys per word.
    """

    def __init__(self, keys: DataFrame, columns: Sequence[str]):
        n_words = min(keys.count() // _KEYS_PER_WORD + 1, MAX_FILTER_WORDS)
        key_hash = F.xxhash64(*columns)
        one = F.lit(1).cast("bigint")
        self._word = F.pmod(
            F.shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY), F.lit(n_words)
        )
        self._bits = F.lit(0)
        for i in range(_BITS_PER_KEY):
            bit_position = (
                F.shiftrightunsigned(key_hash, 6 * i).bitwiseAND(63).cast("int")
            )
            self._bits = self._bits.bitwiseOR(
                F.call_function("shiftleft", one, bit_position)
            )
        keys_by_word = keys.groupBy(self._word.alias("filter_word"))
        self._words = F.broadcast(
            keys_by_word.agg(F.bit_or(self._bits).alias("filter_bits"))
        )

    def passing(self, df: DataFrame) -> DataFrame:
        """Return the rows that might match a key, including false positives."""
        return self._where(df, self._is_set())

    def failing(self, df: DataFrame) -> DataFrame:
        """Return the rows that definitely do not match any key."""
        return self._where(df, ~self._is_set())

    def _is_set(self) -> Column:
        return F.zeroifnull("filter_bits").bitwiseAND(self._bits) == self._bits

    def _where(self, df: DataFrame, condition: Column) -> DataFrame:
        joined = df.join(self._words, self._word == F.col("filter_word"), "left")
        return joined.filter(condition).select(df.columns)


def anti_join_keys(df: DataFrame, keys: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Anti join ``df`` with the materialized ``keys``.

    If the keys are too large to broadcast, only rows that pass a Bloom filter are shuffled.
    """
    if fits_broadcast(keys):
        return df.join(keys.hint("broadcast"), list(columns), "left_anti")
    bloom_filter = KeyBloomFilter(keys, columns)
    false_positives = bloom_filter.passing(df).join(
        hint_shuffle_join(keys), list(columns), "left_anti"
    )
    return bloom_filter.failing(df).unionByName(false_positives)


def with_key_match_flag(
    df: DataFrame, keys: DataFrame, columns: Sequence[str], flag_col: str
) -> DataFrame:
    """Add ``flag_col``, which is true for rows that match ``keys`` and null otherwise.

    The keys must be materialized and distinct. If they are too large to broadcast, only rows that
    pass a Bloom filter are shuffled.
    """
    flagged_keys = keys.select(*columns, F.lit(True).alias(flag_col))
    if fits_broadcast(keys):
        return df.join(flagged_keys.hint("broadcast"), list(columns), "left")
    bloom_filter = KeyBloomFilter(keys, columns)
    candidates = bloom_filter.passing(df).join(
        hint_shuffle_join(flagged_keys), list(columns), "left"
    )
    return candidates.unionByName(bloom_filter.failing(df), allowMissingColumns=True)
