"""Incrementally update summary tables as archive files are added and corrected."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.operators.layout import rebalance
from isotherm.operators.records import (
    FILE_KEY,
    OnError,
    by_file_year,
    get_delivered_files,
    parse_lines,
    validate,
    with_file_year,
)
from isotherm.operators.summaries import (
    STATION_YEAR_KEY,
    SUMMARY_SCHEMA,
    merge_station_years,
    summarize,
)
from isotherm.sources.archive import (
    Paths,
    find_incomplete_files,
    list_files,
    read_archive,
    read_distinct_file_lines,
    list_complete_files,
)
from isotherm.sources.files import Files, literal
from isotherm.sources.snapshots import SnapshotTable

STATION_YEAR_SCHEMA = f"station_id string, year int, {SUMMARY_SCHEMA}"


def station_year_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Return the table at ``path`` with one summary per station and year, partitioned by year."""
    return SnapshotTable(spark, path, STATION_YEAR_SCHEMA, ["year"])


def seed_station_years(observations: DataFrame, table: SnapshotTable) -> None:
    """Seed a station-year table from typed observations, unless it is already initialized."""
    table.seed(
        rebalance(summarize(by_file_year(observations), STATION_YEAR_KEY), "year")
    )


def station_file_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Return the table at ``path`` with one summary per station and file, partitioned by year."""
    schema = f"folder string, file_name string, {STATION_YEAR_SCHEMA}"
    return SnapshotTable(spark, path, schema, ["year"])


def load_new_files(
    spark: SparkSession,
    inputs: Paths,
    table: SnapshotTable,
    *,
    on_error: OnError = "fail",
    files_per_step: int = 10_000,
    max_steps: int | None = None,
) -> int:
    """Merge unprocessed files into a station-year table in batches.

    Each batch commits its summaries and source paths atomically, so a run stopped at any point,
    by ``max_steps`` or by a failure, can be resumed by rerunning it. A file with a known missing
    part is deferred until it is complete, and new parts of an already loaded file are merged as
    they arrive. Returns the number of files still to be loaded.
    """
    loaded = {
        path
        for commit_metadata in table.notes()
        for path in commit_metadata.get("files", ())
    }
    listing = list_files(spark, inputs)
    pending = [
        name
        for name, part_paths in listing.items()
        if not loaded.issuperset(part_paths)
    ]
    incomplete = find_incomplete_files(spark, {name: listing[name] for name in pending})
    ready = [name for name in pending if name not in incomplete]
    batches = [
        ready[i : i + files_per_step] for i in range(0, len(ready), files_per_step)
    ]
    for batch in batches[:max_steps]:
        paths = [path for name in batch for path in listing[name] if path not in loaded]
        archive = read_archive(spark, list(map(literal, paths)), temperatures_only=True)
        summaries = summarize(validate(archive, on_error), STATION_YEAR_KEY)
        table.merge(summaries, merge_station_years, note={"files": paths})
    return len(pending) - sum(map(len, batches[:max_steps]))


def load_archives(
    spark: SparkSession,
    inputs: Paths,
    table: SnapshotTable,
    *,
    corrects: str | None = None,
    on_error: OnError = "fail",
) -> None:
    """Run :func:`load_delivery` on text files, which are keyed by full path and must be complete.

    ``corrects`` is the path of a folder in the table, or a suffix that matches exactly one folder.
    """
    load_delivery(
        read_distinct_file_lines(spark, inputs),
        table,
        listing=list_complete_files(spark, inputs),
        corrects=corrects and _resolve_stored_folder(table.read(), corrects),
        on_error=on_error,
    )


def load_delivery(
    lines: DataFrame,
    table: SnapshotTable,
    *,
    listing: DataFrame | None = None,
    corrects: str | None = None,
    on_error: OnError = "fail",
) -> None:
    """Load a delivery's summaries into a station-file table, replacing rows for the same files.

    Files come from ``listing``, which may include empty files, or otherwise from ``lines``. With
    ``corrects``, they are treated as new versions of the same-named files in that folder. A file
    replaces its earlier version even if it no longer has any readings. Other years are unchanged.
    """
    files = lines if listing is None else listing
    if corrects is not None:
        lines, files = (
            df.withColumn("folder", F.lit(corrects)) for df in (lines, files)
        )
    readings = validate(
        with_file_year(parse_lines(lines, temperatures_only=True)), on_error
    )
    summaries = summarize(readings, (*FILE_KEY, *STATION_YEAR_KEY))
    table.replace(get_delivered_files(files), FILE_KEY, rebalance(summaries, "year"))


def _resolve_stored_folder(summaries: DataFrame, name: str) -> str:
    path = Files(summaries.sparkSession).qualified(name)
    folder = F.col("folder")
    matches = summaries.filter(
        (folder == path) | folder.endswith(f"/{name.rstrip('/')}")
    )
    folders = sorted(row.folder for row in matches.select(folder).distinct().collect())
    if path not in folders and len(folders) != 1:
        raise ValueError(
            f"{name} must name one folder of the table, but it names {folders}"
        )
    return path if path in folders else folders[0]
