"""Shared test helpers for building small tables and comparing results."""

import datetime as dt
import gzip
import math
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from isotherm.sources.tables import SCHEMAS

TOLERANCE = 1e-7

# Synthetic test data. The expected reports below were computed by hand.
GOLDEN_ARCHIVE = {
    "1880.csv": [
        "STA00000001,18800101,TMIN,-10,,,E,",
        "STA00000001,18800101,TMAX,100,,,E,",
        "STA00000001,18800102,TMIN,-15,,,E,",
        "STA00000001,18800102,TMAX,105,,,E,",
        "STA00000001,18800102,PRCP,30,,,E,",
        "STA00000002,18800101,TMAX,50,,,E,",
        "STA00000003,18800101,TMIN,-1,,,E,",
        "STA00000003,18800102,TMIN,0,,,E,",
        "STA00000004,18800101,SNOW,7,,,E,",
    ],
    "1881.csv.gz": [
        "STA00000001,18810101,TMAX,200,,,E,",
        "STA00000002,18810101,TMAX,70,,X,E,",
        "STA00000002,18810101,TMIN,20,,,E,0700",
    ],
    "1883.csv": [
        "STA00000001,18830101,TMIN,40,,,E,",
        "STA00000005,18820101,TMAX,11,,,E,",
        "STA00000005,18820101,TMAX,11,,,E,",
        "STA00000005,18830102,TMAX,12,,,E,",
    ],
}
GOLDEN_MEANS = [
    "STA00000001,5.0,135.0",
    "STA00000002,20.0,60.0",
    "STA00000003,-0.5,NaN",
    "STA00000005,NaN,11.333333333333334",
]
GOLDEN_SERIES = [
    "STA00000001,[(1880,-12.0,102.0),(1881,NULL,200.0),(1883,40.0,0.0)]",
    "STA00000002,[(1880,NULL,50.0),(1881,20.0,70.0)]",
    "STA00000003,[(1880,0.0,0.0)]",
    "STA00000005,[(1883,0.0,11.0)]",
]
GOLDEN_SUMMARIES = [
    ("STA00000001", 15, 3, 405, 3),
    ("STA00000002", 20, 1, 120, 2),
    ("STA00000003", -1, 2, 0, 0),
    ("STA00000005", 0, 0, 34, 3),
]

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def parse_date(text: str, offset_days: int = 0) -> dt.date:
    """Parse an ISO date and add ``offset_days`` days."""
    return dt.date.fromisoformat(text) + dt.timedelta(offset_days)


def parse_timestamp(text: str, **offset: float) -> dt.datetime:
    """Parse an ISO timestamp as UTC and add an offset given as ``timedelta`` keyword arguments."""
    return dt.datetime.fromisoformat(text).replace(
        tzinfo=dt.timezone.utc
    ) + dt.timedelta(**offset)


def make_observation(
    station, date, element, value, q_flag=None, s_flag="E", year=None
) -> tuple:
    """Build an ``observations`` row. ``year`` defaults to the year of ``date``."""
    return station, date, element, value, None, q_flag, s_flag, None, year or date.year


def make_report(
    report_id, station, date, element, value, received_at, q_flag=None
) -> tuple:
    """Build a ``feed_reports`` row."""
    return (
        report_id,
        station,
        date,
        element,
        value,
        None,
        q_flag,
        "E",
        None,
        received_at,
    )


def make_station(station_id, latitude, longitude, elevation=100.0) -> tuple:
    """Build a ``stations`` row."""
    return station_id, latitude, longitude, elevation, f"Name of {station_id}", None


def make_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from rows. ``schema`` is a flat DDL string or an archive table name."""
    columns = [column.split() for column in SCHEMAS.get(schema, schema).split(",")]
    fields = pa.schema((name, _ARROW_TYPES[type_name]) for name, type_name in columns)
    return pa.Table.from_pylist(
        [dict(zip(fields.names, row, strict=True)) for row in rows], fields
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from rows. See :func:`make_arrow_table` for the schema format."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_tables(directory: Path, **tables: Iterable[tuple]) -> str:
    """Write every archive table as Parquet, empty by default, and return the directory."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), directory / f"{name}.parquet"
        )
    return str(directory)


def write_files(directory: Path, files: Mapping[str, Iterable[str]]) -> str:
    """Write text files under ``directory``, gzipping ``.gz`` files, and return the directory."""
    for name, lines in files.items():
        content = "".join(f"{line}\n" for line in lines).encode()
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )
    return str(directory)


def read_report_files(directory: Path) -> list[list[str]]:
    """Return the lines of each part file in a report directory."""
    return [part.read_text().splitlines() for part in sorted(directory.glob("part-*"))]


def read_report_lines(directory: Path) -> list[str]:
    """Return the sorted lines from all part files in a report directory."""
    return sorted(line for lines in read_report_files(directory) for line in lines)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of row tuples."""
    return sorted(map(tuple, df.select(*columns or "*").collect()), key=_sort_key)


def collect_columns(df: DataFrame, *columns: str) -> list[np.ndarray]:
    """Collect the given columns as NumPy arrays."""
    return [
        np.array(column.to_pylist()) for column in df.select(*columns).toArrow().columns
    ]


def rmse(predicted: np.ndarray, actual: np.ndarray | float) -> float:
    """Return the root mean squared error."""
    return np.sqrt(np.mean((predicted - actual) ** 2))


def run_sql(statement: str, tables: str) -> pa.Table:
    """Run a DuckDB statement against the Parquet files in the ``tables`` directory."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.sql(
                f"CREATE VIEW {name} AS FROM read_parquet('{tables}/{name}.parquet')"
            )
        return conn.sql(statement).to_arrow_table()


def assert_matches_sql(df: DataFrame, statement: str, tables: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as the SQL statement's result."""
    actual = df.toArrow()
    expected = run_sql(statement, tables)
    assert [(field.name, _normalize_type(field.type)) for field in actual.schema] == [
        (field.name, _normalize_type(field.type)) for field in expected.schema
    ]
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))


def assert_same_rows(
    actual: Iterable, expected: Iterable, tolerance: float = TOLERANCE
) -> None:
    """Assert that two multisets of rows are equal, comparing floats within a tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _normalize_type(data_type: pa.DataType):
    if pa.types.is_list(data_type):
        return [_normalize_type(data_type.value_type)]
    if pa.types.is_struct(data_type):
        return {field.name: _normalize_type(field.type) for field in data_type}
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _sort_key(row: tuple) -> tuple:
    exact_keys = [
        (1, value) if isinstance(value, (str, int, dt.date)) else (0,) for value in row
    ]
    return exact_keys, [round(value, 4) for value in row if isinstance(value, float)]


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, (float, int)):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=tolerance)
    if isinstance(actual, dict) and isinstance(expected, dict):
        return _is_close(list(actual.items()), list(expected.items()), tolerance)
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in pairs
        )
    return actual == expected
