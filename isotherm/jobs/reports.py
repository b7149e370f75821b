"""Jobs that generate sorted text reports from yearly text files."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.functions.readings import is_reading
from isotherm.operators.records import OnError, parse_lines, validate, with_file_year
from isotherm.operators.rendering import means_report, series_report
from isotherm.operators.summaries import (
    mean_aggs,
    finalize_means,
    merge_summaries,
    station_means,
    station_series,
    summarize,
    summary_aggs,
    with_means,
    yearly_means,
    compute_yearly_totals,
)
from isotherm.sources.archive import (
    ALL_YEARS,
    Paths,
    YearSpan,
    read_archive,
    read_lines,
    read_observations,
    require_no_path_overlap,
)
from isotherm.sources.files import Files
from isotherm.sources.reports import add_report_files, write_report
from isotherm.sources.scratch import materialize
from isotherm.sources.tables import read_table, store_table

SUMMARIES_FOLDER = "_summaries/by_file"


class FailedYear(NamedTuple):
    """A year whose report failed, with a sample malformed line."""

    year: int
    source_file: str
    error: str
    line: str

    def describe(self) -> str:
        """Format the failure as a log message."""
        return f"No report for {self.year}: {self.error} in {self.source_file}: {self.line!r}"


def run_station_means(
    spark: SparkSession,
    inputs: Paths,
    output: str,
    *,
    year: int | None = None,
    on_error: OnError = "fail",
    replace: bool = False,
) -> None:
    """Report each station's mean TMIN and TMAX over all inputs, or over one year's files."""
    require_no_path_overlap(spark, inputs, output)
    if year is None:
        observations = read_observations(spark, inputs, temperatures_only=True)
    else:
        observations = read_archive(spark, inputs, (year, year), temperatures_only=True)
    write_report(
        means_report(station_means(validate(observations, on_error))), output, replace
    )


def run_summarized_means(
    spark: SparkSession,
    inputs: Paths,
    output: str,
    *,
    on_error: OnError = "fail",
    replace: bool = False,
) -> DataFrame:
    """Store a summary per file and station, then build the station means report from them.

    The summaries are kept in ``_summaries/by_file`` under the output folder, where report readers
    ignore them. Returns each station's file count, totals and means.
    """
    require_no_path_overlap(spark, inputs, output)
    readings = validate(
        read_observations(spark, inputs, temperatures_only=True), on_error
    )
    file_summaries = summarize(readings, ("source_file", "station_id"))
    with Files(spark).publishing(output, replace) as staging_dir:
        staged_summaries = store_table(
            file_summaries, f"{staging_dir}/{SUMMARIES_FOLDER}"
        )
        add_report_files(
            means_report(finalize_means(merge_summaries(staged_summaries))), staging_dir
        )
    published_summaries = read_table(
        spark, f"{output}/{SUMMARIES_FOLDER}", file_summaries.schema
    )
    n_files = F.count("*").alias("n_files")
    return with_means(
        published_summaries.groupBy("station_id").agg(n_files, *summary_aggs())
    )


def run_station_series(
    spark: SparkSession,
    inputs: Paths,
    output: str,
    *,
    years: YearSpan | None = None,
    on_error: OnError = "fail",
    truncate: bool = True,
    zero_fill_last: bool = True,
    replace: bool = False,
) -> None:
    """Report each station's annual means in year order, over all inputs or a year range."""
    require_no_path_overlap(spark, inputs, output)
    archive = read_archive(spark, inputs, years, temperatures_only=True)
    annual_means = yearly_means(validate(archive, on_error), truncate)
    write_report(
        series_report(station_series(annual_means), zero_fill_last), output, replace
    )


def write_series_report(
    summaries: DataFrame,
    output: str,
    *,
    truncate: bool = True,
    zero_fill_last: bool = True,
    replace: bool = False,
) -> None:
    """Write the series report from any summaries with station and year columns."""
    write_report(
        format_series_lines(compute_yearly_totals(summaries), truncate, zero_fill_last),
        output,
        replace,
    )


def format_series_lines(
    totals: DataFrame, truncate: bool = True, zero_fill_last: bool = True
) -> DataFrame:
    """Format the series report lines from one summary per station and year."""
    return series_report(
        station_series(finalize_means(totals, truncate)), zero_fill_last
    )


def run_yearly_reports(
    spark: SparkSession, inputs: Paths, output: str, *, replace: bool = False
) -> list[FailedYear]:
    """Write a station means report to ``output/year=YYYY`` for each year with no malformed lines.

    All years are processed in one pass. Each year's malformed lines are aggregated into one row
    that identifies a source file; only that file is reread to get a sample line. Files without a
    year are not read. Returns the failed years, for which no output is written.
    """
    require_no_path_overlap(spark, inputs, output)
    station_key = F.when(is_reading(), F.col("station_id")).alias("station_id")
    error_file_hash = F.min(
        F.when(F.isnotnull("error"), F.xxhash64("source_file"))
    ).alias("blamed")
    grouped = read_archive(spark, inputs, ALL_YEARS).groupBy("year", station_key)
    fs = Files(spark)
    with fs.publishing(output, replace) as staging_dir:
        means = materialize(grouped.agg(*mean_aggs(), error_file_hash))
        error_hash_by_year = dict(means.groupBy("year").agg(F.min("blamed")).collect())
        valid_years = [
            year for year, file_hash in error_hash_by_year.items() if file_hash is None
        ]
        for year in valid_years:
            fs.make_folder(f"{staging_dir}/year={year}")
        valid_means = means.filter(
            F.col("year").isin(valid_years) & F.isnotnull("station_id")
        )
        add_report_files(means_report(valid_means), staging_dir, split_by=("year",))
    return _find_failed_years(
        spark,
        inputs,
        [
            file_hash
            for file_hash in error_hash_by_year.values()
            if file_hash is not None
        ],
    )


def _find_failed_years(
    spark: SparkSession, inputs: Paths, file_hashes: list[int]
) -> list[FailedYear]:
    if not file_hashes:
        return []
    lines = read_lines(spark, inputs, ALL_YEARS).filter(
        F.xxhash64("source_file").isin(file_hashes)
    )
    malformed = with_file_year(parse_lines(lines)).filter(F.isnotnull("error"))
    error_samples = malformed.groupBy("year").agg(
        F.min(F.struct("source_file", "error", "line"))
    )
    return sorted(FailedYear(year, *sample) for year, sample in error_samples.collect())
