"""Helpers for partitioning, skew handling and output file layout."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MIN_ROWS_PER_FILE = 50_000

_COPIES_PER_STEP = 4096


def cluster_sorted(
    df: DataFrame,
    by: str | Sequence[str] = "station_id",
    order: Sequence[str] = ("year",),
    num_partitions: int | None = None,
) -> DataFrame:
    """Repartition by key and sort each partition by the key, then by ``order``.

    A key is never split across partitions, so aggregate first if the keys may be skewed.
    """
    keys = [by] if isinstance(by, str) else list(by)
    repartition_args = keys if num_partitions is None else [num_partitions, *keys]
    return df.repartition(*repartition_args).sortWithinPartitions(*keys, *order)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def deterministic_salt(df: DataFrame, salt_by: str | Column) -> Column:
    """Return a salt that can spread a key over all partitions and is stable across task retries."""
    # The salt is never null. Marking it non-nullable stops joins from adding null filters that
    # prevent shuffle reuse.
    return F.coalesce(
        F.pmod(F.xxhash64(salt_by), F.lit(get_shuffle_partitions(df))), F.lit(0)
    )


def rebalance(df: DataFrame, *columns: str) -> DataFrame:
    """Rebalance by ``columns`` for a partitioned write, splitting skewed partitions."""
    return df.hint("rebalance", *columns)


def rebalance_if_small_files(df: DataFrame, column: str) -> DataFrame:
    """Rebalance materialized data only if partitioning by ``column`` would write small files.

    Scans that column once to estimate the rows per file if the data were written without a shuffle.
    """
    file_row_counts = df.groupBy(F.spark_partition_id(), column).count()
    rows_per_file = file_row_counts.agg(F.avg("count")).first()[0] or 0
    return df if rows_per_file >= MIN_ROWS_PER_FILE else rebalance(df, column)


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join to prevent a broadcast when both sides scale with the input.

    Spark estimates their size from the compressed source files, which is far too low.
    """
    return df.hint("merge")


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times without a shuffle. Counts must be at least 1.

    Copies are generated in batches to keep memory use low, even for counts in the billions.
    """
    remaining_counts = F.sequence(F.col(count_col), F.lit(1), F.lit(-_COPIES_PER_STEP))
    batch_size = F.least("remaining", F.lit(_COPIES_PER_STEP)).cast("int")
    return (
        df.withColumn("remaining", F.explode(remaining_counts))
        .withColumn("copy", F.explode(F.array_repeat(F.lit(True), batch_size)))
        .drop(count_col, "remaining", "copy")
    )


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    salt_by: str | Column,
    **totals: tuple[Callable[[Column], Column], Column],
) -> DataFrame:
    """Add group aggregates to each row, as a skew-safe alternative to a window aggregate.

    Each entry in ``totals`` pairs a function that can merge its own partial results (``sum``,
    ``min`` or ``max``) with the column to aggregate. Groups are salted by a hash of ``salt_by``.
    Each salt bucket is aggregated and joined separately, so only the partial aggregates are merged
    in a single task. The input must not come directly from a shuffle on ``keys``, which would
    already have put each group in one partition.
    """
    salted = df.withColumn("share", deterministic_salt(df, salt_by))
    group_window = Window.partitionBy(*keys)
    group_totals = (
        salted.groupBy(*keys, "share")
        .agg(*(agg_fn(column).alias(name) for name, (agg_fn, column) in totals.items()))
        .withColumns(
            {
                name: agg_fn(F.col(name)).over(group_window)
                for name, (agg_fn, _) in totals.items()
            }
        )
    )
    return salted.join(hint_shuffle_join(group_totals), [*keys, "share"]).drop("share")
