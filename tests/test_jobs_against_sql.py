"""Run jobs across input scenarios and compare those with exact results against their reference SQL."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module

import pyarrow as pa
import pytest

from tastegrid.jobs import JOBS
from tests.comparing import assert_same_rows, run_sql
from tests.settings import LARGE_SCALE_SETTINGS, NON_UTC_SETTINGS

TABLE_JOBS = [name for name in JOBS if name != "import_files"]
SQL_BY_JOB = {
    name: getattr(import_module(f"{JOBS[name].__module__}_sql"), name.upper(), None)
    for name in TABLE_JOBS
}
EXACT_MATCH_JOBS = [name for name in TABLE_JOBS if SQL_BY_JOB[name]]
JOBS_WITH_SIZE_CHECKS = [
    "recommend_all_users",
    "recommend_by_average",
    "recommend_by_genre",
    "recommend_by_walk",
    "serve_recommendations",
    "audience_for_movies",
    "explain_recommendations",
    "diversify_recommendations",
    "similar_movies_by_factors",
    "similar_movies_by_ratings",
    "predict_by_neighbours",
    "fit_biases_alternating",
    "stream_serve_requests",
]

SCENARIOS = {
    "sample": ("small_dir", {}, EXACT_MATCH_JOBS),
    "odd": ("odd_dir", NON_UTC_SETTINGS, TABLE_JOBS),
    "empty": ("empty_dir", {}, TABLE_JOBS),
    "large": ("odd_dir", LARGE_SCALE_SETTINGS, JOBS_WITH_SIZE_CHECKS),
}
CASES = [
    (scenario, name) for scenario, (_, _, names) in SCENARIOS.items() for name in names
]


@pytest.fixture(scope="module")
def outcomes(request, session_with) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases concurrently, since a single job on so few rows leaves most cores idle."""

    def run_case(
        name: str, data_dir: str, settings: dict
    ) -> tuple[pa.Table, pa.Table | None]:
        return JOBS[name](session_with(settings), data_dir).toArrow(), SQL_BY_JOB[
            name
        ] and run_sql(data_dir, SQL_BY_JOB[name])

    futures = {}
    with ThreadPoolExecutor(6) as pool:
        for case in (
            item.callspec.params["case"]
            for item in request.session.items
            if item.module is request.module
        ):
            data_fixture, settings, _ = SCENARIOS[case[0]]
            futures[case] = pool.submit(
                run_case, case[1], request.getfixturevalue(data_fixture), settings
            )
        yield futures
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_job(outcomes, case):
    result, expected = outcomes[case].result()
    if expected is not None:
        assert_same_rows(result, expected)
    if case[0] != "empty":
        assert len(result) > 0
