"""Skew-tolerant joins and broadcast size checks."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.sources.workspace import materialize

MAX_PUSHDOWN_KEYS = 1000


def join_lookup(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup table on an integer ``key`` that may be heavily skewed in ``df``.

    Adaptive query execution splits a skewed partition across tasks only if the join does not share
    a shuffle with an upstream or downstream aggregation on the same key. Joining on the key's
    bitwise complement matches the same rows and prevents that sharing. Spark still broadcasts a
    small lookup table automatically.
    """
    keyed_lookup = lookup.withColumn("_route", lookup_join_key(key)).drop(key)
    return df.join(keyed_lookup, lookup_join_key(key) == F.col("_route"), how).drop(
        "_route"
    )


def lookup_join_key(key: str) -> Column:
    """Return the join key used by ``join_lookup``. Data already partitioned by it is not reshuffled."""
    return F.bitwise_not(key)


def filter_by_keys(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``df`` whose ``key`` appears in ``keys``."""
    return join_lookup(df, keys.select(key), key, "left_semi")


def build_key_filter(keys: DataFrame, key: str) -> Callable[[DataFrame], DataFrame]:
    """Build a ``filter_by_keys`` equivalent for large stored tables, whose cost scales with the number of integer keys.

    A small key set becomes a pushdown predicate, letting scans skip row groups of a table clustered by
    ``key``. A larger set is materialized so Spark can tell whether to broadcast it and avoid a shuffle.
    """
    distinct_keys = materialize(keys.select(key).dropna().distinct())
    collected_keys = collect_if_small(distinct_keys, MAX_PUSHDOWN_KEYS)
    if collected_keys is None:
        return lambda df: filter_by_keys(df, distinct_keys, key)
    return lambda df: df.filter(
        f"{key} IN ({', '.join(map(str, collected_keys[key].to_pylist())) or 'NULL'})"
    )


def collect_if_small(df: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect ``df`` as an Arrow table to broadcast to Python tasks, or return ``None`` if it exceeds ``max_rows``."""
    table = df.limit(max_rows + 1).toArrow()
    return table if len(table) <= max_rows else None
