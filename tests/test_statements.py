"""Compare every query that has reference SQL with the result of running that SQL in DuckDB."""

from collections.abc import Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.support import LARGE_DATA_CONF, assert_matches_sql, sample_dir
from wastelens.registry import queries
from wastelens.statements import has_statement, load_statement

PACKAGES = {
    name: query.__module__.removesuffix(".queries") for name, query in queries().items()
}
QUERIES_WITH_SQL = [
    name for name, package in PACKAGES.items() if has_statement(package, name)
]


def compare(spark, name: str, data_dir: str, settings: Mapping[str, str]) -> None:
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    assert_matches_sql(
        queries()[name](session, data_dir),
        load_statement(PACKAGES[name], name),
        data_dir,
    )


@pytest.fixture(scope="module")
def comparisons(
    request, spark, awkward_dir, empty_dir
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases concurrently, since each is a sequence of small jobs that leaves most cores idle."""
    inputs = {
        "sample": (sample_dir("sf0.01"), {}),
        "awkward": (awkward_dir, LARGE_DATA_CONF),
        "empty": (empty_dir, {}),
    }
    selected_params = (
        test.callspec.params
        for test in request.session.items
        if test.module is request.module
    )
    cases = [(params["name"], params["tables"]) for params in selected_params]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (name, tables): pool.submit(compare, spark, name, *inputs[tables])
        for name, tables in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
