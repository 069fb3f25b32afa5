"""Property-based tests comparing the NumPy kernels with brute-force implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tastegrid.kernels.arrays import vector_column
from tastegrid.kernels.least_squares import Equations, Penalty, regroup_by_id
from tastegrid.kernels.selection import CandidateBlock, ScoringSettings

hypothesis_settings = settings(
    deadline=None, max_examples=150, database=None, derandomize=True
)


@hypothesis_settings
@given(
    seed=st.integers(0, 2**32),
    n_options=st.integers(1, 300),
    width=st.integers(0, 4),
    clipped=st.booleans(),
)
def test_top_k_selection_is_exact_with_pruning_and_ties(
    seed, n_options, width, clipped
):
    rng, n_queries = np.random.default_rng(seed), 12
    ids = rng.permutation(1000)[:n_options] - 500
    candidate_params, query_params = (
        rng.integers(-4, 5, (n, width + 1)) / 4 for n in (n_options, n_queries)
    )
    seen = [
        [*rng.choice(ids, rng.integers(0, n_options + 1), replace=False), 9999]
        for _ in range(n_queries)
    ]
    top_ks = rng.integers(1, 9, n_queries)
    scoring = ScoringSettings(width, 3.5, (1, 5) if clipped else (-np.inf, np.inf))

    def build_table(params: np.ndarray, **columns: object) -> pa.Table:
        return pa.table(
            {"bias": params[:, 0], "factors": vector_column(params[:, 1:]), **columns}
        )

    block = CandidateBlock(build_table(candidate_params, option_id=ids), scoring)
    actual = pa.Table.from_batches(
        block.search(
            build_table(query_params, id=np.arange(n_queries), depth=top_ks, seen=seen)
        )
    )

    expected = []
    for query_id, params in enumerate(query_params):
        scores = np.clip(
            3.5
            + params[0]
            + candidate_params[:, 0]
            + candidate_params[:, 1:] @ params[1:],
            *scoring.bounds
        )
        ranked = sorted(
            (-score, candidate)
            for score, candidate in zip(scores, ids)
            if candidate not in seen[query_id]
        )
        expected += [
            (query_id, rank, candidate, -key)
            for rank, (key, candidate) in enumerate(ranked[: top_ks[query_id]], 1)
        ]
    assert sorted(zip(*actual.to_pydict().values())) == expected


@hypothesis_settings
@given(
    seed=st.integers(0, 2**32),
    n_rows=st.integers(1, 200),
    width=st.integers(1, 6),
    n_parts=st.integers(1, 9),
)
def test_ridge_solutions_are_invariant_to_partitioning_aggregation_and_packing(
    seed, n_rows, width, n_parts
):
    rng = np.random.default_rng(seed)
    keys = np.sort(rng.geometric(0.4, n_rows))
    features = rng.normal(size=(n_rows, width))
    target = rng.normal(size=n_rows)
    weight = rng.integers(1, 4, n_rows)
    penalty = Penalty(bias=2.0, factors=0.5, factors_per_row=0.1)

    partitions = np.array_split(np.arange(n_rows), min(n_parts, n_rows))
    packed = [
        Equations.of(keys[idx], features[idx], target[idx], weight[idx])
        .condensed()
        .pack()
        for idx in partitions
    ]
    regrouped = regroup_by_id(Equations.unpack(batch, width) for batch in packed)
    solutions = pa.Table.from_batches(
        equations.solution_batch(penalty) for equations in regrouped
    ).to_pylist()

    assert [row["id"] for row in solutions] == sorted(set(keys))
    for row in solutions:
        mask = keys == row["id"]
        x = np.c_[np.ones(mask.sum()), features[mask]]
        w = weight[mask]
        gram = x.T * w @ x + np.diag([2.0] + [0.5 + 0.1 * w.sum()] * width)
        expected = np.linalg.solve(gram, x.T * w @ target[mask])
        assert row["n_rows"] == w.sum()
        np.testing.assert_allclose([row["bias"], *row["factors"]], expected, atol=1e-9)
