"""Spark jobs for archives of daily weather-station observations.

The top-level API computes station means and series from yearly text files. Everything else is
available in the subpackages ``operators``, ``models``, ``jobs``, ``streaming`` and ``plans``.
"""

from isotherm.operators.layout import cluster_sorted
from isotherm.operators.records import (
    by_file_year,
    temperatures,
    union_inputs,
    validate,
)
from isotherm.operators.rendering import means_report, series_report
from isotherm.operators.summaries import (
    finalize_means,
    merge_summaries,
    station_means,
    station_series,
    summarize,
    to_summary_rows,
    yearly_means,
)
from isotherm.sources.archive import read_archive, read_observations
from isotherm.sources.reports import read_report, write_report

__all__ = [
    "by_file_year",
    "cluster_sorted",
    "finalize_means",
    "means_report",
    "merge_summaries",
    "read_archive",
    "read_observations",
    "read_report",
    "series_report",
    "station_means",
    "station_series",
    "summarize",
    "temperatures",
    "to_summary_rows",
    "union_inputs",
    "validate",
    "write_report",
    "yearly_means",
]
