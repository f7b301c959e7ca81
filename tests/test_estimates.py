"""Tests that approximate queries match the exact results within their error bounds."""

import bisect

import pytest

from pricetide.analytics import sql as analytics_sql
from pricetide.analytics.queries import approx_similar_coins
from pricetide.quality import queries, sql
from tests.awkward_data import write_awkward_datasets
from tests.support import DAY_MS, collect_rows, run_sql, write_datasets


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def data_dir(request, sample_dir, tmp_path_factory) -> str:
    if request.param == "sample":
        return sample_dir
    write = write_awkward_datasets if request.param == "awkward" else write_datasets
    return write(tmp_path_factory.mktemp(request.param))


def zip_with_sql_rows(result, statement: str, data_dir: str):
    return zip(
        sorted(collect_rows(result)),
        sorted(collect_rows(run_sql(statement, data_dir))),
        strict=True,
    )


def assert_quantiles(
    estimates, probabilities, sorted_values: list, rank_error: float
) -> None:
    assert list(estimates) == sorted(estimates)
    for estimate, probability in zip(estimates, probabilities, strict=True):
        min_rank = bisect.bisect_left(sorted_values, estimate) + 1
        max_rank = bisect.bisect(sorted_values, estimate)
        tolerance = rank_error * len(sorted_values) + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance
            <= probability * len(sorted_values)
            <= max_rank + tolerance
        )


def test_distinct_counts(spark, data_dir):
    result = queries.approx_feed_cardinality(spark, data_dir)
    for estimate, exact in zip_with_sql_rows(result, sql.EXACT_CARDINALITY, data_dir):
        assert estimate[:3] == exact[:3]
        assert estimate[3:] == pytest.approx(exact[3:], rel=0.05, abs=2)


def test_price_quantiles(spark, data_dir):
    result = queries.approx_price_quantiles(spark, data_dir)
    for row, (*key, prices) in zip_with_sql_rows(
        result, sql.SORTED_MONTHLY_PRICES, data_dir
    ):
        assert row[:3] == (*key, len(prices))
        assert_quantiles(row[3:], (0.05, 0.5, 0.95), prices, 0.01)


def test_delay_quantiles(spark, data_dir):
    result = queries.approx_fetch_delay(spark, data_dir)
    for row, (date, delays) in zip_with_sql_rows(
        result, sql.SORTED_DAILY_DELAYS, data_dir
    ):
        assert row[:3] == (
            date,
            len(delays),
            sum(delay > 2 * DAY_MS for delay in delays),
        )
        assert_quantiles(row[3:], (0.5, 0.95, 0.99), delays, 0.002)


def test_similar_coins(spark, data_dir):
    exact = {
        (a, b): s
        for a, b, s in collect_rows(run_sql(analytics_sql.ALL_SIMILAR_PAIRS, data_dir))
    }
    approx_pairs = collect_rows(approx_similar_coins(spark, data_dir))
    assert (
        len({row[:2] for row in approx_pairs}) == len(approx_pairs) >= 0.9 * len(exact)
    )
    assert all(
        similarity == pytest.approx(exact[a, b], rel=1e-9)
        for a, b, similarity in approx_pairs
    )
