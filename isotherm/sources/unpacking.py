"""Reconstruct archive text files from a table of numbered lines."""

import re
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.sources.archive import PART_MARKER
from isotherm.sources.files import Files, literal

MIN_LINES_PER_PART = 100_000

# Matches characters that are unsafe in a path, would hide the file from Spark, or would imply a
# compression codec that was not applied.
_UNSAFE_IN_NAME = re.compile(
    r"[^\w.-]|^[._]|_$|\.(?=(?:bz2|deflate|gzip|lz4|snappy|zstd?)$)", re.A
)


def unpack_archive(
    lines: DataFrame,
    output_dir: str,
    lines_per_piece: int | None = None,
    subfolder: str = "",
) -> dict[str, str]:
    """Write numbered lines, unchanged and in order, to ``output_dir/folder/file_name``.

    Files ending in ``.gz`` are compressed, and unsafe characters in names are percent-encoded.
    Files longer than ``lines_per_piece`` lines are split into parts so they can be written and
    read in parallel; the default part size is a quarter of a shuffle partition. If ``subfolder``
    is set, files are written to that subfolder within each folder.
    Returns a mapping from each folder name to its output path.
    """
    spark = lines.sparkSession
    if lines_per_piece is None:
        n_parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
        lines_per_piece = max(lines.count() // n_parts, MIN_LINES_PER_PART)
    part_id = F.floor((F.col("line_no") - 1) / lines_per_piece)
    slots = lines.withColumn(
        "slot", F.concat_ws("_", F.hex("folder"), F.hex("file_name"), part_id)
    )
    is_compressed = F.col("file_name").endswith(".gz")
    codec_filters = {"none": ~is_compressed, "gzip": is_compressed}
    fs = Files(spark)
    with fs.publishing(output_dir) as staging_dir:
        with ThreadPoolExecutor(len(codec_filters)) as pool:
            paths = (f"{staging_dir}/_parts/{codec}" for codec in codec_filters)
            write = inheritable_thread_target(spark)(_write_parts)
            list(
                pool.map(
                    write,
                    map(slots.where, codec_filters.values()),
                    paths,
                    codec_filters,
                )
            )
        parts = fs.glob(f"{literal(staging_dir)}/_parts/*/slot=*/part-*")
        locations = {part: _get_output_location(part) for part in parts}
        folders = {
            folder: f"{folder}/{subfolder}".rstrip("/")
            for folder, _ in locations.values()
        }
        for path in folders.values():
            fs.make_folder(f"{staging_dir}/{path}")
        fs.rename_all(
            {
                part: f"{staging_dir}/{folders[folder]}/{name}"
                for part, (folder, name) in locations.items()
            }
        )
    return {
        unquote(folder): f"{output_dir}/{path}"
        for folder, path in sorted(folders.items())
    }


def _write_parts(slots: DataFrame, path: str, compression: str) -> None:
    """Write each part to its own partition directory, since Spark controls the file names."""
    sorted_df = slots.repartition("slot").sortWithinPartitions("slot", "line_no")
    sorted_df.select("slot", "line").write.partitionBy("slot").text(
        path, compression=compression
    )


def _get_output_location(part_path: str) -> tuple[str, str]:
    *hex_names, part_id = part_path.split("/")[-2].removeprefix("slot=").split("_")
    folder, name = (
        _escape_file_name(bytes.fromhex(hex_name).decode()) for hex_name in hex_names
    )
    if part_id != "0":
        name += f"{PART_MARKER}{part_id}{'.gz' if part_path.endswith('.gz') else ''}"
    return folder, name


def _escape_file_name(name: str) -> str:
    def percent_encode(match: re.Match) -> str:
        return "".join(f"%{byte:02X}" for byte in match.group().encode())

    return _UNSAFE_IN_NAME.sub(percent_encode, name) or "%"
