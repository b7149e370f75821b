"""Command-line interface. Exits with 0 on success, 1 on job failure and 2 on a usage error."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from isotherm.jobs import exports, incremental, reports
from isotherm.jobs.ingest import IngestedArchive
from isotherm.jobs.revisions import RevisedObservations, revise_summaries
from isotherm.operators.audit import audit_files
from isotherm.operators.comparison import diff_reports
from isotherm.operators.records import by_file_year
from isotherm.operators.summaries import STATION_YEAR_KEY, to_summary_rows
from isotherm.plans.catalog import all_queries
from isotherm.session import build_session
from isotherm.sources.archive import Paths, read_numbered_lines, require_no_path_overlap
from isotherm.sources.files import literal
from isotherm.sources.reports import read_report
from isotherm.sources.snapshots import SnapshotTable
from isotherm.sources.tables import SCHEMAS, load_tables, read_table
from isotherm.streaming.arrivals import arriving_lines, arriving_reports
from isotherm.streaming.feed import FeedLanding
from isotherm.streaming.means import AnnualSeries, ArchiveMeans, WeeklyMeans
from isotherm.streaming.monitors import ContactSessions, MinMaxPairs, RecordAlerts

STREAMING_JOBS = {
    "archive-means": ArchiveMeans,
    "feed": FeedLanding,
    "annual-series": AnnualSeries,
    "weekly-means": WeeklyMeans,
    "min-max-pairs": MinMaxPairs,
    "sessions": ContactSessions,
    "record-alerts": RecordAlerts,
}

# Argument definitions, keyed by the names used in COMMANDS. Each is passed to the command handler
# as a keyword argument of the same name, or of the name in ``dest``.
ARGUMENTS = {
    "inputs": dict(nargs="+", help="text files, folders or patterns; plain or gzip"),
    "output": dict(help="the folder to write, which must not exist"),
    "store": dict(help="the folder of the stored table, which is created if it is new"),
    "summaries": dict(help="a store of summaries that another command has written"),
    "table": dict(
        help="a loader's STORE, a stream's STORE/table, or a revised STORE/observations"
    ),
    "old": dict(help="the folder of the earlier report"),
    "new": dict(help="the folder of the later report"),
    "year": dict(type=int),
    "first_year": dict(type=int),
    "last_year": dict(type=int),
    "observations": dict(help="a Parquet table of typed observations"),
    "revisions": dict(help="a Parquet table of revisions"),
    "tables": dict(help="the folder that holds the archive's tables as NAME.parquet"),
    "query": dict(choices=all_queries(), metavar="query", help="one of: %(choices)s"),
    "stream": dict(choices=STREAMING_JOBS),
    "inbox": dict(help="the folder in which files arrive"),
    "--skip-malformed": dict(
        dest="on_error",
        action="store_const",
        const="drop",
        default="fail",
        help="skip malformed lines instead of failing",
    ),
    "--replace": dict(action="store_true", help="take the place of an earlier report"),
    "--exact": dict(
        dest="truncate", action="store_false", help="do not truncate the means"
    ),
    "--no-zero-fill": dict(
        dest="zero_fill_last",
        action="store_false",
        help="print NULL instead of 0.0 for a missing mean in a station's last year",
    ),
    "--files-per-step": dict(
        type=int, default=argparse.SUPPRESS, help="files to store at a time"
    ),
    "--max-steps": dict(type=int, help="stop after so many steps; a later run resumes"),
    "--corrects": dict(
        metavar="FOLDER", help="replace the namesakes loaded from this folder"
    ),
    "--tables": dict(help="the archive's tables, for the streams that start from them"),
    "--every": dict(
        metavar="INTERVAL", help="keep running with a batch every, say, '5 minutes'"
    ),
}


def _report_year_means(spark: SparkSession, **options) -> None:
    """Report each station's mean TMIN and TMAX over one year's files."""
    reports.run_station_means(spark, **options)


def _report_series_for_year_range(
    spark: SparkSession, first_year: int, last_year: int, **options
) -> None:
    """Report each station's annual means for a year range, reading only those years' files."""
    reports.run_station_series(spark, years=(first_year, last_year), **options)


def _report_series_from_table(
    spark: SparkSession, observations: str, output: str, **options
) -> None:
    """Report each station's annual means from a typed table instead of text files."""
    require_no_path_overlap(spark, literal(observations), output)
    summary_rows = to_summary_rows(
        by_file_year(_read_observations(spark, observations)), STATION_YEAR_KEY
    )
    reports.write_series_report(summary_rows, output, **options)


def _report_series_from_summaries(
    spark: SparkSession, summaries: str, output: str, **options
) -> None:
    """Report each station's annual means from stored summaries, without reading the archive."""
    table = incremental.station_year_table(spark, summaries)
    if not table.exists():
        raise FileNotFoundError(f"No summaries are stored in {summaries}")
    require_no_path_overlap(spark, literal(summaries), output)
    reports.write_series_report(table.read(), output, **options)


def _compare_reports(spark: SparkSession, old: str, new: str, output: str) -> None:
    """Write a table of the means that differ between two reports of the same kind."""
    diff_reports(read_report(spark, old), read_report(spark, new)).write.parquet(output)


def _write_yearly_reports(spark: SparkSession, **options) -> None:
    """Write one report per year. A malformed line fails its year; the others are still written."""
    if failures := reports.run_yearly_reports(spark, **options):
        raise ValueError("\n".join(failure.describe() for failure in failures))


def _audit(spark: SparkSession, inputs: Paths, output: str) -> None:
    """Write a table summarizing each file and whether it would pass strict validation."""
    audit_files(read_numbered_lines(spark, inputs)).write.parquet(output)


def _ingest(spark: SparkSession, inputs: Paths, store: str) -> None:
    """Load text files into a typed table partitioned by year, and quarantine malformed lines."""
    IngestedArchive(spark, store).ingest_files(inputs)


def _load_summaries(spark: SparkSession, inputs: Paths, store: str, **options) -> None:
    """Incrementally merge new files into a table of station-year summaries."""
    table = incremental.station_year_table(spark, store)
    print(
        f"{incremental.load_new_files(spark, inputs, table, **options)} files are left to load"
    )


def _load_delivery(spark: SparkSession, inputs: Paths, store: str, **options) -> None:
    """Load per-file summaries into a table, replacing those of earlier file versions."""
    table = incremental.station_file_table(spark, store)
    incremental.load_archives(spark, inputs, table, **options)


def _merge_revisions(
    spark: SparkSession, observations: str, revisions: str, store: str
) -> None:
    """Merge a batch of revisions into a stored table seeded from the given observations."""
    table = RevisedObservations(spark, store)
    table.seed(_read_observations(spark, observations))
    table.apply(read_table(spark, revisions, SCHEMAS["obs_revisions"]))


def _revise_summaries(
    spark: SparkSession, observations: str, revisions: str, store: str
) -> None:
    """Apply the full revision log to the station-year summaries of unrevised observations."""
    unrevised = _read_observations(spark, observations)
    table = incremental.station_year_table(spark, store)
    incremental.seed_station_years(unrevised, table)
    revise_summaries(
        unrevised, read_table(spark, revisions, SCHEMAS["obs_revisions"]), table
    )


def _export_stations(spark: SparkSession, observations: str, output: str) -> None:
    """Export the readings sorted by station and year, with each station in one file."""
    exports.export_by_station(
        by_file_year(_read_observations(spark, observations)), output
    )


def _export_years(spark: SparkSession, observations: str, output: str) -> None:
    """Export typed observations as yearly text files that the report commands can read."""
    exports.export_yearly_files(_read_observations(spark, observations), output)


def _run_stream(
    spark: SparkSession,
    stream: str,
    inbox: str,
    store: str,
    tables: str | None,
    every: str | None,
) -> None:
    """Run a streaming job on an input directory, resuming from its last checkpoint."""
    job = STREAMING_JOBS[stream](spark, store)
    if job.seed_tables:
        if tables is None:
            raise ValueError(f"{stream} starts from the archive and needs --tables")
        job.seed(*load_tables(spark, tables, *job.seed_tables))
    read_stream = arriving_lines if isinstance(job, ArchiveMeans) else arriving_reports
    job.start(read_stream(spark, inbox), every).awaitTermination()


def _list_superseded_folders(spark: SparkSession, table: str) -> None:
    """List the folders that a stored table no longer uses, for a retention policy to expire."""
    for folder in SnapshotTable.open(spark, table).superseded():
        print(folder)


def _run_query(spark: SparkSession, query: str, tables: str, output: str) -> None:
    """Run a named query over the archive's tables and write its result as Parquet."""
    all_queries()[query].run(spark, tables).write.parquet(output)


def _read_observations(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, SCHEMAS["observations"])


_REPORT_ARGS = "--skip-malformed --replace"
_SERIES_ARGS = f"{_REPORT_ARGS} --exact --no-zero-fill"
_LOAD_ARGS = "inputs store --skip-malformed"

COMMANDS: dict[str, tuple[Callable[..., object], str]] = {
    "station-means": (reports.run_station_means, f"inputs output {_REPORT_ARGS}"),
    "summarized-means": (reports.run_summarized_means, f"inputs output {_REPORT_ARGS}"),
    "year-means": (_report_year_means, f"inputs year output {_REPORT_ARGS}"),
    "station-series": (reports.run_station_series, f"inputs output {_SERIES_ARGS}"),
    "span-series": (
        _report_series_for_year_range,
        f"inputs first_year last_year output {_SERIES_ARGS}",
    ),
    "table-series": (
        _report_series_from_table,
        "observations output --replace --exact --no-zero-fill",
    ),
    "stored-series": (
        _report_series_from_summaries,
        "summaries output --replace --exact --no-zero-fill",
    ),
    "compare-reports": (_compare_reports, "old new output"),
    "yearly-reports": (_write_yearly_reports, "inputs output --replace"),
    "audit": (_audit, "inputs output"),
    "ingest": (_ingest, "inputs store"),
    "load-summaries": (_load_summaries, f"{_LOAD_ARGS} --files-per-step --max-steps"),
    "load-delivery": (_load_delivery, f"{_LOAD_ARGS} --corrects"),
    "revise": (_merge_revisions, "observations revisions store"),
    "revise-summaries": (_revise_summaries, "observations revisions store"),
    "export-stations": (_export_stations, "observations output"),
    "export-years": (_export_years, "observations output"),
    "stream": (_run_stream, "stream inbox store --tables --every"),
    "superseded": (_list_superseded_folders, "table"),
    "query": (_run_query, "query tables output"),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser, using the first line of each handler's docstring as its help text."""
    parser = argparse.ArgumentParser(
        prog="isotherm", description="Jobs over weather archives."
    )
    subparsers = parser.add_subparsers(metavar="command", required=True)
    for name, (handler, arguments) in COMMANDS.items():
        summary = inspect.getdoc(handler).splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(function=handler)
        for argument in arguments.split():
            subparser.add_argument(argument, **ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command, in the given session or a new one, and return its exit status."""
    try:
        options = vars(build_parser().parse_args(argv))
    except SystemExit as exc:
        return exc.code
    try:
        options.pop("function")(spark or build_session(), **options)
    except Exception as error:
        print(f"isotherm: {type(error).__name__}: {error}", file=sys.stderr)
        return 1
    return 0
