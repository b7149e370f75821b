"""Exact deduplication using a binomial tree merge of sorted digest runs.

Each input partition (``lane``) sorts its digests into a run. Every level combines ``fan_in``
adjacent lanes: their runs are split into that many digest ranges and shuffled, and one task merges
each range. Every range therefore has its own binomial tree, a task holds at most about one
partition's digests, and all duplicates of a text occupy a single entry in a run.
"""

import hashlib
import heapq
import struct
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from typing import Literal

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from isotherm.llm.lines import ascii_lower
from isotherm.llm.rows import (
    ROW_KEY,
    join_salted,
    select_kept_rows,
    materialize,
    select_text_columns,
)
from isotherm.llm.tasks import Batches, map_batches, make_text_udf
from isotherm.operators.membership import KeyBloomFilter

# Entry fields, in sort order: the text's digest, length and SHA-256; the preferred doc_id's null
# flag, rank and row id; the row count.
_ENTRY = struct.Struct(">QQ32s?qqQ")
_RUNS_SCHEMA = "lane long, digest_range long, run binary"
_GROUPS_SCHEMA = "sha256 binary, keep_id long, keep_row long, group_size long"
_DIGESTS_TYPE = pa.struct(
    {"digest": pa.binary(), "n_bytes": pa.int64(), "sha256": pa.binary()}
)


def find_exact_duplicates(
    docs: DataFrame,
    keep: Literal["smallest", "largest"] = "smallest",
    fan_in: int = 8,
    digest: Callable[[bytes], int] = xxh3_64_intdigest,
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, sha256, row_key`` for each row.

    Texts are compared with A-Z lowercased, and null is treated as empty. Runs are sorted by a
    64-bit ``digest``; entries with the same digest merge only if their lengths and SHA-256 also
    match. As a final check, the texts in each group are compared byte by byte.

    Exactly one row per group is ``kept``: the one with the smallest or largest id, or one such row
    if that id is duplicated. Null ids rank last. ``group_size`` counts rows, including duplicates.
    """
    if keep not in ("smallest", "largest") or fan_in < 2:
        raise ValueError(
            "Keep the 'smallest' or 'largest' id, and merge at least two runs at once"
        )
    # The merge retains the smallest rank. Inverting an id's bits reverses the order of ids.
    rank_mask = 0 if keep == "smallest" else -1
    digests = materialize(_compute_digests(docs, digest), "digests")
    num_lanes = (digests.agg(F.max("lane")).first()[0] or 0) + 1

    num_ranges = fan_in
    runs = map_batches(
        digests.drop(ROW_KEY), _make_sort_stage(rank_mask, fan_in), _RUNS_SCHEMA
    )
    while num_ranges < num_lanes:
        num_ranges *= fan_in
        runs = runs.groupBy("lane", "digest_range").applyInArrow(
            _make_merge_stage(fan_in, num_ranges), _RUNS_SCHEMA
        )
    groups = runs.groupBy("digest_range").applyInArrow(
        _make_final_stage(rank_mask), _GROUPS_SCHEMA
    )

    joined = join_salted(digests, groups, "sha256", "row")
    is_unique = F.col("group_size").isNull()
    decisions = joined.select(
        "doc_id",
        F.when(is_unique, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (is_unique | (F.col("row") == F.col("keep_row"))).alias("kept"),
        "sha256",
        ROW_KEY,
    )
    return _verify_groups(docs, materialize(decisions, "copies"))


def drop_exact_duplicates(
    docs: DataFrame, keep: Literal["smallest", "largest"] = "smallest"
) -> DataFrame:
    """Return the kept row of each :func:`find_exact_duplicates` group, with all its columns."""
    return select_kept_rows(docs, find_exact_duplicates(docs, keep))


def _compute_digests(docs: DataFrame, digest: Callable[[bytes], int]) -> DataFrame:
    def hash_texts(batch: pa.Array) -> pa.Array:
        lowercased = map(bytes.lower, batch.cast(pa.binary()).to_pylist())
        values = [
            (digest(text).to_bytes(8, "big"), len(text), hashlib.sha256(text).digest())
            for text in lowercased
        ]
        return pa.array(values, _DIGESTS_TYPE)

    hash_udf = make_text_udf(
        docs.sparkSession, hash_texts, "digest binary, n_bytes long, sha256 binary"
    )
    hashed = select_text_columns(docs).select(
        "doc_id", ROW_KEY, hash_udf("text").alias("hashes")
    )
    lane = F.spark_partition_id().alias("lane")
    row_id = F.monotonically_increasing_id().alias("row")
    return hashed.select(lane, "hashes.*", "doc_id", row_id, ROW_KEY)


def _make_sort_stage(rank_mask: int, fan_in: int) -> Callable[[Batches], Batches]:
    """Build the first stage, which sorts rows into deduplicated runs."""

    def sort(batches: Batches) -> Batches:
        for batch in batches:
            for lane, rows in groupby(
                zip(*batch.to_pydict().values()), lambda row: row[0]
            ):
                entries = sorted(
                    (
                        int.from_bytes(key, "big"),
                        size,
                        sha,
                        doc_id is None,
                        (doc_id or 0) ^ rank_mask,
                        row_id,
                        1,
                    )
                    for _, key, size, sha, doc_id, row_id in rows
                )
                yield _partition_run(
                    _deduplicate_entries(entries), lane // fan_in, fan_in
                )

    return sort


def _make_merge_stage(fan_in: int, num_ranges: int) -> Callable[[pa.Table], pa.Table]:
    """Build a stage that merges one lane and range into narrower ranges of the parent lane."""

    def merge(runs: pa.Table) -> pa.Table:
        return pa.table(
            _partition_run(
                _merge_runs(runs), runs["lane"][0].as_py() // fan_in, num_ranges
            )
        )

    return merge


def _make_final_stage(rank_mask: int) -> Callable[[pa.Table], pa.Table]:
    """Build the final stage, which merges one range's runs and returns its duplicate groups."""

    def finalize(runs: pa.Table) -> pa.Table:
        groups = [
            (sha256, None if is_null_id else rank ^ rank_mask, row_id, count)
            for _, _, sha256, is_null_id, rank, row_id, count in _merge_runs(runs)
            if count > 1
        ]
        int_fields = dict.fromkeys(("keep_id", "keep_row", "group_size"), pa.int64())
        group_type = pa.struct({"sha256": pa.binary(), **int_fields})
        return pa.Table.from_struct_array(pa.array(groups, group_type))

    return finalize


def _merge_runs(runs: pa.Table) -> Iterator[tuple]:
    return _deduplicate_entries(
        heapq.merge(*map(_ENTRY.iter_unpack, runs["run"].to_pylist()))
    )


def _deduplicate_entries(entries: Iterable[tuple]) -> Iterator[tuple]:
    """Yield the first of the sorted entries per (digest, length, SHA-256), with counts summed."""
    for _, group in groupby(entries, lambda entry: entry[:3]):
        *first, count = next(group)
        yield *first, count + sum(entry[-1] for entry in group)


def _partition_run(
    entries: Iterable[tuple], lane: int, num_ranges: int
) -> pa.RecordBatch:
    """Split a run into ``num_ranges`` equal digest ranges, with one row per non-empty range."""
    runs = {
        range_id: b"".join(_ENTRY.pack(*entry) for entry in group)
        for range_id, group in groupby(
            entries, lambda entry: entry[0] * num_ranges >> 64
        )
    }
    return pa.record_batch(
        {
            "lane": [lane] * len(runs),
            "digest_range": list(runs),
            "run": list(runs.values()),
        }
    )


def _verify_groups(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return ``decisions``, or raise on a SHA-256 collision. Texts are deduplicated map-side."""
    row_hash = F.xxhash64(ROW_KEY).alias("row")
    bloom_filter = KeyBloomFilter(
        decisions.filter(F.col("group_size") > 1).select(row_hash), ["row"]
    )
    candidates = bloom_filter.passing(
        select_text_columns(docs).select(row_hash, "text")
    )
    normalized = candidates.select(ascii_lower(F.col("text")).alias("form")).distinct()
    if (
        not normalized.groupBy(F.sha2("form", 256))
        .count()
        .filter(F.col("count") > 1)
        .isEmpty()
    ):
        raise RuntimeError("Different texts have the same SHA-256")
    return decisions
