"""Read yearly text files: ``station,yyyyMMdd,element,value,m_flag,q_flag,s_flag,obs_time``.

Each file is identified by its full path, and its name starts with its year. A large file may
have additional parts named ``NAME~piece1``, ``NAME~piece2`` and so on, which all belong to the
logical file ``NAME``. If parts arrive incrementally, naming them ``NAME~piece1of3`` to
``NAME~piece3of3`` lets the loaders detect when the file is complete.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isotherm.functions.parsing import percent_decode
from isotherm.operators.records import (
    FILE_KEY,
    parse_lines,
    union_inputs,
    with_file_year,
)
from isotherm.sources.files import Files, is_hidden, literal
from isotherm.sources.scratch import broadcast_if_small, create_scratch_folder
from isotherm.sources.tables import store_table

Paths = str | Sequence[str]
YearSpan = tuple[int, int]

ALL_YEARS = (0, 9999)
PART_MARKER = "~piece"

_PART_SUFFIX_PATTERN = re.compile(rf"{PART_MARKER}([0-9]+)(?:of([0-9]+))?(?:\.gz)?$")


def read_observations(
    spark: SparkSession, paths: Paths, temperatures_only: bool = False
) -> DataFrame:
    """Parse each input line into a row, with the reason in ``error`` if it is malformed.

    ``temperatures_only`` allows well-formed lines of other elements to be skipped without parsing.
    """
    return parse_lines(read_lines(spark, paths), temperatures_only)


def read_archive(
    spark: SparkSession,
    paths: Paths,
    years: YearSpan | None = None,
    temperatures_only: bool = False,
) -> DataFrame:
    """Like :func:`read_observations`, but add a ``year`` column derived from the file name."""
    return with_file_year(
        parse_lines(read_lines(spark, paths, years), temperatures_only)
    )


def read_lines(
    spark: SparkSession, paths: Paths, years: YearSpan | None = None
) -> DataFrame:
    """Read files, folders and glob patterns as ``source_file, folder, file_name, line``.

    Inputs are not deduplicated: a file matched by two paths is read twice. ``years`` is an
    optional inclusive ``(first, last)`` range; files outside it are never opened.
    """
    scans = (
        _scan(spark, group, years)
        for group in _group_disjoint_paths(_resolve_paths(spark, paths))
    )
    return union_inputs(*scans).select(*_file_columns(), "line")


def read_distinct_file_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Like :func:`read_lines`, but read each file once even if several paths match it."""
    return _scan_distinct_files(spark, paths).select(*_file_columns(), "line")


def read_numbered_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read each distinct input file with line numbers: ``folder, file_name, line_no, line``.

    File splits are read in parallel, so a line number is the position within its split plus the
    line counts of preceding splits. Split boundaries can differ between scans, so the lines are
    materialized first.
    """
    scan = _scan_distinct_files(spark, paths).withColumn(
        "row_id", F.monotonically_increasing_id()
    )
    lines = store_table(scan, f"{create_scratch_folder(spark, 'numbering')}/lines")
    part_number = F.concat(
        F.lit("0"), F.regexp_extract("name", _PART_SUFFIX_PATTERN.pattern, 1)
    )
    split_window = Window.partitionBy("source_file").orderBy(
        part_number.cast("bigint"), "start"
    )
    lines_before = F.sum("n_lines").over(split_window) - F.col("n_lines")
    offsets = (
        lines.groupBy("path", "name", "start")
        .agg(F.count("*").alias("n_lines"), F.min("row_id").alias("first_row"))
        .select("*", *_file_columns())
        .select(
            "path",
            "start",
            *FILE_KEY,
            (lines_before + 1 - F.col("first_row")).alias("offset"),
        )
    )
    line_no = (F.col("row_id") + F.col("offset")).alias("line_no")
    return lines.join(broadcast_if_small(offsets), ["path", "start"]).select(
        *FILE_KEY, line_no, "line"
    )


def list_files(spark: SparkSession, paths: Paths) -> dict[str, list[str]]:
    """Map each distinct logical input file to the paths of its parts, in name order."""
    fs = Files(spark)
    parts_by_file = defaultdict(list)
    for part in sorted(
        {
            file_path
            for path in _resolve_paths(spark, paths)
            for file_path in fs.walk(path)
        }
    ):
        parts_by_file[_PART_SUFFIX_PATTERN.sub("", part)].append(part)
    return dict(parts_by_file)


def find_incomplete_files(
    spark: SparkSession, listing: dict[str, list[str]]
) -> set[str]:
    """Return the listed files with a part that has not arrived or is excluded from the inputs."""
    fs = Files(spark)
    folders = {name.rpartition("/")[0] for name in listing}
    patterns = (f"{literal(folder)}/*{PART_MARKER}*" for folder in folders)
    existing_parts = {path for pattern in patterns for path in fs.glob(pattern)}
    partially_listed = {
        _PART_SUFFIX_PATTERN.sub("", path)
        for path in existing_parts.difference(*listing.values())
    }
    return {
        name
        for name, parts in listing.items()
        if name in partially_listed or not _has_all_parts(parts)
    }


def list_complete_files(spark: SparkSession, paths: Paths) -> DataFrame:
    """List all input files, even empty ones, as ``folder, file_name``. Raise on missing parts."""
    listing = list_files(spark, paths)
    if incomplete := find_incomplete_files(spark, listing):
        raise ValueError(f"Not all pieces of {min(incomplete)} are among the inputs")
    rows = [dict(zip(FILE_KEY, name.rsplit("/", 1))) for name in listing]
    schema = pa.schema((column, pa.string()) for column in FILE_KEY)
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def require_no_path_overlap(spark: SparkSession, inputs: Paths, output: str) -> None:
    """Raise if overwriting the output would remove all or part of an input."""
    fs = Files(spark)
    if fs.exists(output):
        target = fs.qualified(output)
        for path in _resolve_paths(spark, inputs):
            if f"{path}/".startswith(f"{target}/") or target.startswith(f"{path}/"):
                raise ValueError(f"The output {output} overlaps the input {path}")


def _has_all_parts(parts: list[str]) -> bool:
    matches = [_PART_SUFFIX_PATTERN.search(part) for part in parts]
    part_numbers = sorted(int(match[1]) if match else 0 for match in matches)
    declared_totals = {int(match[2]) for match in matches if match and match[2]}
    expected = (
        range(1, max(declared_totals) + 1) if declared_totals else range(len(parts))
    )
    return len(declared_totals) <= 1 and part_numbers == list(expected)


def _resolve_paths(spark: SparkSession, paths: Paths) -> list[str]:
    fs = Files(spark)
    resolved = []
    for pattern in [paths] if isinstance(paths, str) else paths:
        matches = fs.glob(pattern)
        if not is_hidden(pattern):
            matches = [path for path in matches if not is_hidden(path)]
        if not matches:
            raise FileNotFoundError(f"Input path does not exist: {pattern}")
        resolved += matches
    if not resolved:
        raise ValueError("At least one input path is needed")
    return resolved


def _group_disjoint_paths(paths: list[str]) -> list[list[str]]:
    """Split paths into groups with no duplicate or nested paths within a group.

    A single scan deduplicates files matched by several paths, so each group needs its own scan.
    """
    path_counts = Counter()
    groups = defaultdict(list)
    for path in sorted(paths, key=len):
        prefixes = accumulate(path.split("/"), "{}/{}".format)
        groups[sum(path_counts[prefix] for prefix in prefixes)].append(path)
        path_counts[path] += 1
    return list(groups.values())


def _scan_distinct_files(spark: SparkSession, paths: Paths) -> DataFrame:
    return _scan(spark, _group_disjoint_paths(_resolve_paths(spark, paths))[0])


def _scan(
    spark: SparkSession, paths: list[str], years: YearSpan | None = None
) -> DataFrame:
    lines = spark.read.text(
        [literal(path) for path in paths],
        recursiveFileLookup=True,
        pathGlobFilter=None if years is None else _year_range_pattern(*years),
    )
    return lines.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_name").alias("name"),
        F.col("_metadata.file_block_start").alias("start"),
        F.col("value").alias("line"),
    )


def _file_columns() -> list[Column]:
    """Derive the logical file columns from a part's URI-encoded ``path`` and ``name``."""

    def strip_part_suffix(column: str) -> Column:
        stripped = F.regexp_replace(column, _PART_SUFFIX_PATTERN.pattern, "")
        return F.when(F.col("name").contains(PART_MARKER), stripped).otherwise(
            F.col(column)
        )

    folder = F.left("path", F.length("path") - F.length("name") - 1)
    return [
        strip_part_suffix("path").alias("source_file"),
        percent_decode(folder).alias("folder"),
        percent_decode(strip_part_suffix("name")).alias("file_name"),
    ]


def _year_range_pattern(first_year: int, last_year: int) -> str:
    """Build a glob for file names starting with a year in the range, one alternative per decade."""
    if not ALL_YEARS[0] <= first_year <= last_year <= ALL_YEARS[1]:
        raise ValueError(f"Not a span of four-digit years: {first_year} to {last_year}")
    decade_patterns = (
        f"{start // 10:03d}[{max(first_year, start) % 10}-{min(last_year, start + 9) % 10}]"
        for start in range(first_year - first_year % 10, last_year + 1, 10)
    )
    return "{" + ",".join(decade_patterns) + "}*"
