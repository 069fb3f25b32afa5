"""Per-key ridge regression that scales to any number of keys and rows per key."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tastegrid.kernels.arrays import column, to_matrix
from tastegrid.kernels.least_squares import (
    PACKED_SCHEMA,
    SOLUTION_SCHEMA,
    Equations,
    Penalty,
    regroup_by_id,
)


def ridge_by_key(
    observations: DataFrame, n_features: int, penalty: Penalty
) -> DataFrame:
    """Fit ``target`` ~ bias + factors . ``features`` for each ``id``, weighting rows by ``weight``.

    Returns ``id, n_rows, bias, factors``. Each task first reduces its rows for an id to a few
    equivalent rows, so shuffle size stays small even if a skewed id holds a third of the input.
    """

    def build_equations(batch: pa.RecordBatch) -> Equations:
        features = to_matrix(batch, "features", n_features)
        return Equations.of(
            column(batch, "id"),
            features,
            column(batch, "target"),
            column(batch, "weight"),
        )

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for equations in regroup_by_id(map(build_equations, batches)):
            yield equations.condensed().pack()

    sorted_df = observations.selectExpr(
        "bigint(id) AS id", "features", "target", "weight"
    ).sortWithinPartitions("id")
    return solve_condensed(
        sorted_df.mapInArrow(reduce_partition, PACKED_SCHEMA), n_features, penalty
    )


def solve_condensed(packed: DataFrame, n_features: int, penalty: Penalty) -> DataFrame:
    """Repartition the pre-aggregated equations by id and solve the system for each id."""

    def solve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for equations in regroup_by_id(
            Equations.unpack(batch, n_features) for batch in batches
        ):
            yield equations.solution_batch(penalty)

    return (
        packed.repartition("id")
        .sortWithinPartitions("id")
        .mapInArrow(solve_partition, SOLUTION_SCHEMA)
    )
