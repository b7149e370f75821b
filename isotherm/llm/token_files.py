"""Read and write a corpus as a single token id stream in patched frame-of-reference (PFOR) blocks.

``frames/`` stores the stream in ascending ``doc_id`` order, in partitions written in parallel. Each
row is one binary frame (see :mod:`isotherm.llm.pfor`) of whole documents, with their ids and
lengths and the frame's offset in its partition. ``index/`` stores each partition's files and its
offsets in the stream. Uncompressed Parquet is used only as a container: it provides Spark's commit
protocol, so a failed task leaves no partial output on any file system.
"""

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.llm import pfor
from isotherm.llm.arrays import binary_array, bounded_slices, lengths_to_offsets
from isotherm.llm.rows import ROW_KEY, select_text_columns
from isotherm.llm.tasks import Batches, iter_chunks, map_batches, iter_tuples
from isotherm.llm.tokenization import CHUNK_BYTES, ID_TYPE, text_encoder
from isotherm.sources.files import Files, literal
from isotherm.sources.tables import empty_table, read_table

FRAME_TOKENS = 1 << 16

_FRAMES_SCHEMA = "part long, offset long, end long, doc_ids array<long>, lengths array<long>, frame binary"
_INDEX_SCHEMA = "part long, part_start long, part_end long, files array<string>"
_SPAN_SCHEMA = "start long, ids binary"
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.block.size": 16 << 20,
    "parquet.enable.dictionary": False,
    "parquet.page.size.row.check.min": 4,
}


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int = 0,
    percentile: float = 90,
) -> None:
    """Write each document's token ids, followed by ``end_id``, to a new directory.

    The output is complete once the index is written. A null or empty text produces only ``end_id``.
    Every row is written, including duplicates. Rows with the same ``doc_id`` are ordered by text
    hash, and null ids sort last.
    """
    spark = docs.sparkSession
    Files(spark).require_absent(path)
    encode = text_encoder(spark, tokenizer_path, end_id)

    def encode_frames(batches: Batches) -> Batches:
        partition_id = TaskContext.get().partitionId()
        tokens_written = 0
        for chunk in iter_chunks(batches, CHUNK_BYTES):
            ids, offsets = encode(chunk["text"])
            lengths = np.diff(offsets)
            row_bounds = [
                0,
                *(
                    row_slice.stop
                    for row_slice in bounded_slices(lengths, FRAME_TOKENS)
                ),
            ]
            token_bounds = offsets[row_bounds]
            yield pa.record_batch(
                {
                    "part": np.full(len(token_bounds) - 1, partition_id),
                    "offset": tokens_written + token_bounds[:-1],
                    "end": tokens_written + token_bounds[1:],
                    "doc_ids": pa.ListArray.from_arrays(row_bounds, chunk["doc_id"]),
                    "lengths": pa.ListArray.from_arrays(row_bounds, lengths),
                    "frame": [
                        pfor.encode(tokens, percentile)
                        for tokens in np.split(ids, token_bounds[1:-1])
                    ],
                }
            )
            tokens_written += len(ids)

    sort_keys = F.col("doc_id").asc_nulls_last(), F.col("text_hash")
    rows = select_text_columns(docs).select("doc_id", f"{ROW_KEY}.text_hash", "text")
    sorted_df = (
        rows.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("text_hash")
    )
    map_batches(sorted_df, encode_frames, _FRAMES_SCHEMA).write.options(
        **_PARQUET_OPTIONS
    ).parquet(f"{path}/frames")
    _write_index(spark, path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Return ``doc_id, start, n_tokens, ids`` per document, where ``start`` is its stream offset.

    ``ids`` holds the token ids, including the end id, as little-endian unsigned 32-bit integers.
    """

    def decode_frames(batches: Batches) -> Batches:
        for frame_start, doc_ids, lengths, frame in iter_tuples(batches):
            offsets = lengths_to_offsets(lengths)
            ids = pfor.decode(frame).astype(ID_TYPE, copy=False)
            yield pa.record_batch(
                {
                    "doc_id": pa.array(doc_ids, pa.int64()),
                    "start": frame_start + offsets[:-1],
                    "n_tokens": lengths,
                    "ids": binary_array(ids, offsets * ID_TYPE.itemsize),
                }
            )

    frames = read_table(spark, f"{path}/frames", _FRAMES_SCHEMA)
    indexed_frames = _add_frame_starts(frames, _read_index(spark, path)).select(
        "start", "doc_ids", "lengths", "frame"
    )
    return map_batches(
        indexed_frames,
        decode_frames,
        "doc_id long, start long, n_tokens long, ids binary",
    )


def read_span(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """Read the token range ``[start, stop)`` as rows of ``start, ids``.

    Returns no rows if the range is empty or outside the stream. Only the files, row groups and
    blocks that overlap the range are opened, read and decoded.
    """

    def decode_frames(batches: Batches) -> Batches:
        for frame_start, frame in iter_tuples(batches):
            ids = pfor.decode(
                frame, max(start - frame_start, 0), stop - frame_start
            ).astype(ID_TYPE)
            yield pa.record_batch(
                {"start": [max(start, frame_start)], "ids": [ids.tobytes()]}
            )

    index = _read_index(spark, path).filter(
        (F.col("part_start") < stop) & (F.col("part_end") > start)
    )
    parts = sorted(index.collect())
    if start >= stop or not parts:
        return empty_table(spark, _SPAN_SCHEMA)
    first_part, last_part = parts[0], parts[-1]
    frames = (
        spark.read.schema(_FRAMES_SCHEMA)
        .parquet(
            *(literal(f"{path}/frames/{name}") for part in parts for name in part.files)
        )
        .filter(
            (F.col("part") > first_part.part)
            | (F.col("end") > start - first_part.part_start)
        )
        .filter(
            (F.col("part") < last_part.part)
            | (F.col("offset") < stop - last_part.part_start)
        )
    )
    return map_batches(
        _add_frame_starts(frames, index).select("start", "frame"),
        decode_frames,
        _SPAN_SCHEMA,
    )


def _write_index(spark: SparkSession, path: str) -> None:
    """Write the frame index, with one small row per non-empty partition."""
    files = F.collect_set("_metadata.file_name").alias("files")
    frames = read_table(spark, f"{path}/frames", _FRAMES_SCHEMA)
    parts = (
        frames.groupBy("part")
        .agg(F.max("end").alias("size"), files)
        .toArrow()
        .sort_by("part")
    )
    bounds = lengths_to_offsets(parts["size"].to_numpy())
    columns = [parts["part"], bounds[:-1], bounds[1:], parts["files"]]
    index = spark.createDataFrame(
        pa.table(columns, ["part", "part_start", "part_end", "files"])
    )
    index.coalesce(1).write.parquet(f"{path}/index")


def _read_index(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, f"{path}/index", _INDEX_SCHEMA)


def _add_frame_starts(frames: DataFrame, index: DataFrame) -> DataFrame:
    """Add each frame's stream offset as ``start``, broadcasting only two integers per partition."""
    joined_df = frames.join(F.broadcast(index.select("part", "part_start")), "part")
    return joined_df.withColumn("start", F.col("part_start") + F.col("offset"))
