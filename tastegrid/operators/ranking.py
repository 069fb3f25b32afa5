"""Ranking operators that add a 1-based ``rank`` column for a given sort order."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastegrid.sources.workspace import materialize

SortOrder = Sequence[Column | str]


def validate_top_n(n: int) -> None:
    """Raise ``ValueError`` unless ``n`` is positive."""
    if n < 1:
        raise ValueError(f"A list must have a length of at least 1, not {n}")


def get_top_n(df: DataFrame, order_by: SortOrder, n: int) -> DataFrame:
    """Return the top ``n`` rows. Each task keeps its local top ``n``, and only the final rows are ranked."""
    validate_top_n(n)
    top_rows = (
        df.orderBy(*order_by).limit(n).coalesce(1).sortWithinPartitions(*order_by)
    )
    return top_rows.withColumn(
        "rank", (F.monotonically_increasing_id() + 1).cast("int")
    )


def get_top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, n: int | Column
) -> DataFrame:
    """Return the top ``n`` rows per group. A constant ``n`` lets Spark apply the limit before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= n)


def rank_all(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Rank all rows globally without moving them to a single partition.

    Rows are sorted and materialized to fix the range partition boundaries. A row's rank is its
    position within its partition plus the row count of all preceding partitions.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumns(
            {
                "_range": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    stats = sorted(
        sorted_df.groupBy("_range")
        .agg(F.count("*").alias("size"), F.max("_place").alias("last"))
        .collect()
    )
    last_ranks = accumulate(part.size for part in stats)
    offsets = ", ".join(
        f"{part['_range']}, {rank - part.last}L"
        for part, rank in zip(stats, last_ranks)
    )
    return sorted_df.select(
        *df.columns, F.expr(f"int(_place + map({offsets or '0, 0L'})[_range]) AS rank")
    )
