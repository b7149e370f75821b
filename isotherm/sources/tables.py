"""Schemas and I/O for the typed archive tables, each stored as ``NAME.parquet`` in one folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from isotherm.sources.files import literal

RECORD_SCHEMA = (
    "station_id string, obs_date date, element string, value bigint, "
    "m_flag string, q_flag string, s_flag string, obs_time string"
)

SCHEMAS = {
    "archive_lines": "folder string, file_name string, line_no bigint, line string",
    "observations": f"{RECORD_SCHEMA}, file_year int",
    "feed_reports": f"report_id bigint, {RECORD_SCHEMA}, received_at timestamp",
    "obs_revisions": (
        "revision_id bigint, change_kind string, station_id string, obs_date date, "
        "element string, value bigint, q_flag string, issued_at timestamp"
    ),
    "stations": (
        "station_id string, latitude double, longitude double, elevation double, "
        "station_name string, remarks string"
    ),
    "countries": "country_code string, country_name string",
}


def load_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Load an archive table from the ``tables`` folder using its declared schema."""
    return read_table(spark, f"{tables}/{name}.parquet", SCHEMAS[name])


def load_tables(spark: SparkSession, tables: str, *names: str) -> list[DataFrame]:
    """Load the named archive tables in the given order."""
    return [load_table(spark, tables, name) for name in names]


def read_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a Parquet file or folder with an explicit schema to avoid a schema inference job."""
    return spark.read.schema(schema).parquet(literal(path))


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_columns = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in fields
    )
    return spark.range(0).select(*null_columns).limit(0)


def store_table(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as a new Parquet table and read it back. Fail if the path exists."""
    df.write.parquet(path)
    return read_table(df.sparkSession, path, df.schema)
