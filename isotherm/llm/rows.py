"""Helpers for keying, materializing, joining and filtering corpus rows."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.operators.layout import deterministic_salt, hint_shuffle_join
from isotherm.operators.membership import anti_join_keys
from isotherm.sources.scratch import broadcast_if_small, create_scratch_folder
from isotherm.sources.tables import read_table

ROW_KEY = "row_key"

_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty(docs: DataFrame) -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(docs["text"].cast("string"), F.lit(""))


def row_key(docs: DataFrame) -> Column:
    """Build a non-null key that distinguishes different texts with the same or a null ``doc_id``."""
    doc_id = docs["doc_id"].cast("long")
    return F.struct(
        doc_id.alias("doc_id"), F.xxhash64(text_or_empty(docs)).alias("text_hash")
    )


def select_text_columns(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id, text, row_key`` to avoid name collisions with intermediate columns."""
    doc_id = docs["doc_id"].cast("long")
    return docs.select(
        doc_id.alias("doc_id"),
        text_or_empty(docs).alias("text"),
        row_key(docs).alias(ROW_KEY),
    )


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Compute ``df`` once into a table in shared scratch storage, so it survives executor loss."""
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, label)}/rows"
    with releasing_shuffles(spark):
        df.write.parquet(path, compression="zstd")
    return read_table(spark, path, df.schema)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up a write's shuffle files as soon as it finishes, since later steps read the table."""
    previous_value = spark.conf.get(_RELEASE_SHUFFLES)
    spark.conf.set(_RELEASE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(_RELEASE_SHUFFLES, previous_value)


def join_salted(
    df: DataFrame, lookup_df: DataFrame, join_key: str, salt_by: str
) -> DataFrame:
    """Left-join ``df`` to a lookup table with one row per key, using salting to handle skew.

    Rows are salted by a hash of ``salt_by``, and each lookup row is replicated only for the salts
    that occur with its key. A rare key needs one copy, while a hot key spreads over all partitions.
    """
    salted_df = df.withColumn("share", deterministic_salt(df, salt_by))
    salted_lookup_df = (
        salted_df.select(join_key, "share")
        .distinct()
        .join(hint_shuffle_join(lookup_df), join_key)
    )
    return salted_df.join(
        hint_shuffle_join(salted_lookup_df), [join_key, "share"], "left"
    ).drop("share")


def drop_rows(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Drop documents whose ``row_key`` appears in ``excluded_df``, preserving all columns."""
    excluded_keys = materialize(excluded_df.select(ROW_KEY).distinct(), "unwanted")
    return anti_join_keys(_nest_with_row_key(docs), excluded_keys, [ROW_KEY]).select(
        "row.*"
    )


def select_kept_rows(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one row, with all its columns, for each key marked as kept in ``decisions``.

    ``decisions`` must have one ``row_key, kept`` row per row of ``docs``. Rows with the same id and
    text are deduplicated by keeping the one whose JSON form sorts first. Only dropped or duplicated
    keys are joined to the documents, so a text is not shuffled unless it may match one of them.
    """
    key_stats = decisions.groupBy(ROW_KEY).agg(
        F.max("kept").alias("kept"), F.count("*").alias("n")
    )
    affected_keys = materialize(
        key_stats.filter(~F.col("kept") | (F.col("n") > 1)), "exceptions"
    )
    result_df = anti_join_keys(
        _nest_with_row_key(docs), affected_keys.select(ROW_KEY), [ROW_KEY]
    )
    if not affected_keys.filter("kept").isEmpty():
        duplicates_df = _nest_with_row_key(docs).join(
            broadcast_if_small(affected_keys.filter("kept")), ROW_KEY, "left_semi"
        )
        result_df = result_df.union(
            duplicates_df.groupBy(ROW_KEY).agg(F.min_by("row", F.to_json("row")))
        )
    return result_df.select("row.*")


def _nest_with_row_key(docs: DataFrame) -> DataFrame:
    return docs.select(row_key(docs).alias(ROW_KEY), F.struct("*").alias("row"))
