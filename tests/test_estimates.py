"""Check that sketch-based estimates are within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest

from tallyhouse.plans import estimates
from tests.compare import run_reference_query


@pytest.fixture(params=["odd", "sample"])
def folder(request):
    if request.param == "sample":
        return f"{request.getfixturevalue('data_dir')}/sf0.1"
    return request.getfixturevalue("odd_folder")


def test_distinct_buyers(spark, folder):
    exact = run_reference_query(
        estimates.approx_distinct_buyers, "exact_distinct_buyers", folder
    )
    estimated = {
        row[:2]: row[2:]
        for row in estimates.approx_distinct_buyers(spark, folder).collect()
    }
    assert estimated == {
        row[:2]: pytest.approx(row[2:], rel=0.03, abs=1) for row in exact
    }


def test_purchase_quantiles(spark, folder):
    exact = run_reference_query(
        estimates.approx_purchase_quantiles, "sorted_purchase_amounts", folder
    )
    estimated = {
        row[:2]: row
        for row in estimates.approx_purchase_quantiles(spark, folder).collect()
    }
    assert len(estimated) == len(exact)
    for stay_years, gender, amounts in exact:
        row = estimated[stay_years, gender]
        assert row.fact_rows == len(amounts)
        for name, probability in estimates.QUANTILES.items():
            min_rank, max_rank = (
                search(amounts, row[name]) / len(amounts)
                for search in (bisect_left, bisect_right)
            )
            assert (
                min_rank < max_rank
                and min_rank - 0.005 <= probability <= max_rank + 0.005
            )


def test_hot_feed_keys(spark, folder):
    key_counts = run_reference_query(
        estimates.approx_hot_feed_keys, "feed_key_counts", folder
    )
    line_count = sum(count for kind, _, count in key_counts if kind == "customer")
    exact = {(kind, key): count for kind, key, count in key_counts}
    estimated = {
        (kind, key): count
        for kind, key, count in estimates.approx_hot_feed_keys(spark, folder).collect()
    }
    assert {
        key for key, count in exact.items() if count >= 0.01 * line_count
    } <= estimated.keys()
    for key, count in estimated.items():
        assert exact[key] >= 0.005 * line_count
        assert abs(count - exact[key]) <= 0.001 * line_count
