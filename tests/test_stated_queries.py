"""Check every deterministic query against its reference SQL on sample, edge-case and empty data."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from typing import NamedTuple

import pyarrow as pa
import pytest

from tests.awkward_data import write_awkward_datasets
from tests.stated_queries import REFERENCE_SQL_BY_QUERY
from tests.support import assert_matches_sql, write_datasets

NON_DEFAULT_SESSION_CONF = {
    "spark.sql.session.timeZone": "America/St_Johns",
    "spark.sql.ansi.enabled": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.shuffle.partitions": "4",
}


class Outcomes(NamedTuple):
    kind: str
    data_dir: str
    results: dict[Callable, Future]


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def outcomes(
    request, spark, sample_dir, as_if_large, tmp_path_factory
) -> Iterator[Outcomes]:
    """Run the selected queries concurrently on one dataset variant and yield their futures."""
    data_dir, session_conf = sample_dir, {}
    if request.param == "awkward":
        data_dir = write_awkward_datasets(tmp_path_factory.mktemp("awkward"))
        session_conf = {**as_if_large, **NON_DEFAULT_SESSION_CONF}
    elif request.param == "empty":
        data_dir = write_datasets(tmp_path_factory.mktemp("empty"))
        session_conf = {"spark.sql.shuffle.partitions": "1"}

    def run_query(query: Callable) -> pa.Table:
        session = spark.newSession()
        for key, value in session_conf.items():
            session.conf.set(key, value)
        return query(session, data_dir).toArrow()

    tests = (item for item in request.session.items if item.module is request.module)
    cases = (test.callspec.params for test in tests)
    selected_queries = [
        case["query"] for case in cases if case["outcomes"] == request.param
    ]
    pool = ThreadPoolExecutor(4)
    yield Outcomes(
        request.param,
        data_dir,
        {query: pool.submit(run_query, query) for query in selected_queries},
    )
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "query", REFERENCE_SQL_BY_QUERY, ids=lambda query: query.__name__
)
def test_query_matches_reference_sql(outcomes, query):
    result = outcomes.results[query].result()
    assert_matches_sql(result, REFERENCE_SQL_BY_QUERY[query], outcomes.data_dir)
    assert (
        result.num_rows or outcomes.kind == "empty"
    ), "the data does not exercise this query"
