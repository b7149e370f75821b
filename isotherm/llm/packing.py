"""Pack documents into training sequences using best-fit decreasing (Ding et al., 2024).

Pieces of equal length are interchangeable, as are identically filled sequences. The packing plan
is therefore computed from a histogram of piece lengths, with each step placing many pieces at
once. The plan's size depends on the sequence capacity rather than the corpus size, yet the result
is identical to a single pass over all pieces in descending length order. Tasks then rank the
pieces and look up their placements in the plan.
"""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isotherm.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from isotherm.llm.rows import materialize, select_text_columns
from isotherm.llm.tasks import Batches, iter_chunks, map_batches
from isotherm.llm.tokenization import CHUNK_BYTES, ID_TYPE, text_encoder
from isotherm.operators.layout import get_shuffle_partitions, hint_shuffle_join
from isotherm.sources.shipping import ship_package


class PackingStep(NamedTuple):
    """An assignment of equal-length pieces to consecutive sequences, ``per_sequence`` in each."""

    length: int
    pieces: int
    first_sequence: int
    per_sequence: int
    offset: int


class OpenSequences:
    """Ranges of sequence ids, indexed by remaining capacity with a max segment tree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._runs: list[list[range]] = [[] for _ in range(capacity + 1)]

    def add(self, free_space: int, sequence_ids: range) -> None:
        """Add sequences with the given remaining capacity, ignoring full ones and empty ranges."""
        if free_space and sequence_ids:
            self._runs[free_space].append(sequence_ids)
            self._refresh(free_space)

    def take_tightest(self, length: int) -> tuple[int, range] | None:
        """Pop the range with the least free space that fits ``length``, in logarithmic time."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        free_space = node - self._leaves
        sequence_ids = self._runs[free_space].pop()
        self._refresh(free_space)
        return free_space, sequence_ids

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._largest[node] = free_space if self._runs[free_space] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )


def best_fit_plan(length_counts: Mapping[int, int], capacity: int) -> list[PackingStep]:
    """Compute the best-fit decreasing plan from the number of pieces of each length."""
    if not all(
        length is not None and 0 < length <= capacity for length in length_counts
    ):
        raise ValueError(f"Every piece must have 1 to {capacity} tokens")
    open_sequences = OpenSequences(capacity)
    next_id = 0
    steps = []
    for length, n_pending in sorted(length_counts.items(), reverse=True):
        while n_pending:
            if best_fit := open_sequences.take_tightest(length):
                free_space, sequence_ids = best_fit
            else:
                free_space = capacity
                sequence_ids = range(
                    next_id, next_id - (-n_pending // (capacity // length))
                )
                next_id = sequence_ids.stop
            # A sequence remains the best fit until it cannot hold another piece of this length.
            per_seq = min(free_space // length, n_pending)
            n_filled = min(len(sequence_ids), n_pending // per_seq)
            steps.append(
                PackingStep(
                    length,
                    n_filled * per_seq,
                    sequence_ids.start,
                    per_seq,
                    capacity - free_space,
                )
            )
            open_sequences.add(free_space, sequence_ids[n_filled:])
            open_sequences.add(free_space - per_seq * length, sequence_ids[:n_filled])
            n_pending -= n_filled * per_seq
    return steps


def split_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the result if it exceeds ``capacity``.

    Returns ``doc_id, piece, start, length, ids``, where ``ids`` holds little-endian unsigned 32-bit
    integers. A null or empty text yields one piece containing only ``end_id``. Each row is treated
    as a separate document, even if its id is null or duplicated.
    """
    if capacity < 1:
        raise ValueError("A sequence holds at least one token")
    encode = text_encoder(docs.sparkSession, tokenizer_path, end_id)

    def tokenize_and_split(batches: Batches) -> Batches:
        for chunk in iter_chunks(batches, CHUNK_BYTES):
            ids, offsets = encode(chunk["text"])
            n_pieces = -(-np.diff(offsets) // capacity)
            row_idx = parent_indices(n_pieces)
            piece_idx = concat_ranges(np.zeros_like(n_pieces), n_pieces)
            bounds = np.append(offsets[row_idx] + piece_idx * capacity, len(ids))
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(row_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * capacity,
                    "length": np.diff(bounds),
                    "ids": binary_array(ids, bounds * ID_TYPE.itemsize),
                }
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_batches(
        select_text_columns(docs).select("doc_id", "text"), tokenize_and_split, schema
    )


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset`` based on its ``length`` column.

    Existing ``sequence_id`` and ``offset`` columns are replaced. Sequences are numbered from 0 and
    filled from offset 0 without gaps. Pieces of equal length are ordered by row hash.
    """
    pieces = pieces.drop("sequence_id", "offset")
    hashed_df = pieces.select(
        F.struct("*").alias("piece"),
        F.col("length").cast("long").alias("length"),
        F.xxhash64("*").alias("order"),
    )
    hashed_df = materialize(hashed_df, "pieces")
    steps = best_fit_plan(dict(hashed_df.groupBy("length").count().collect()), capacity)
    broadcast_plan = pieces.sparkSession.sparkContext.broadcast(
        np.array(steps, np.int64).reshape(-1, 5)
    )

    @F.arrow_udf("sequence_id long, offset long")
    def get_placement(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        plan = PackingStep(*broadcast_plan.value.T)
        step_starts = lengths_to_offsets(plan.pieces)
        global_rank = (
            step_starts[np.searchsorted(-plan.length, -lengths.to_numpy())]
            + ranks.to_numpy()
        )
        step = np.searchsorted(step_starts, global_rank, "right") - 1
        sequence_idx, slot = np.divmod(
            global_rank - step_starts[step], plan.per_sequence[step]
        )
        offset = plan.offset[step] + slot * plan.length[step]
        columns = [plan.first_sequence[step] + sequence_idx, offset]
        return pa.StructArray.from_arrays(columns, ["sequence_id", "offset"])

    ship_package(pieces.sparkSession)
    packed_df = _rank_within_length(hashed_df).select(
        "piece", get_placement("length", "rank").alias("place")
    )
    return packed_df.select("piece.*", "place.*")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate packed pieces into rows of ``sequence_id, n_tokens, ids, doc_ids, offsets``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    sequences = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.reduce("pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def _rank_within_length(df: DataFrame) -> DataFrame:
    """Add a zero-based ``rank`` within each length, salting because lengths may be highly skewed."""
    salted_df = df.withColumn(
        "share", F.pmod("order", F.lit(get_shuffle_partitions(df)))
    )
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("share"))
    salt_counts = salted_df.groupBy("length", "share").count()
    salt_offsets = salt_counts.select(
        "length", "share", (running_total - F.col("count")).alias("before")
    )
    local_rank = F.row_number().over(
        Window.partitionBy("length", "share").orderBy("order")
    )
    joined_df = salted_df.join(hint_shuffle_join(salt_offsets), ["length", "share"])
    return joined_df.withColumn("rank", F.col("before") + local_rank - 1)
