"""Tests for the ML models on holdout data and on minimal or degenerate training sets."""

from decimal import Decimal

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from tallyhouse.models.forecast import store_sales_forecast
from tallyhouse.models.purchase_amount import MODEL_MARKER, purchase_amount_model
from tallyhouse.models.segments import customer_segments
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.sql_definitions import load_job_sql
from tests.compare import run_duckdb_query
from tests.rows import write_input_files, fact, values


def purchases(folder):
    return run_duckdb_query(
        load_job_sql(purchase_amount_model, "purchases"), folder
    ).to_pandas()


@pytest.fixture
def sell(source):
    """Return a function that writes the given facts and their dimensions.

    Customers 0 to 59 have no attributes, and each product has its own category.
    """

    def write_sales(facts):
        write_input_files(
            source,
            sales_fact=[
                row | {"sales_id": sales_id} for sales_id, row in enumerate(facts)
            ],
            customer_dim=[{"customer_id": key} for key in range(60)],
            product_dim=[
                {"product_id": key, "product_category": key}
                for key in {row["product_id"] for row in facts}
            ],
            store_dim=[{"store_id": 1}],
        )
        return source

    return write_sales


def test_forecast_equals_least_squares(spark, sell):
    sales = np.random.default_rng(0).choice([0, -40, 15, 70, 300], 60)
    date_ids = [
        year * 10000 + month * 100 + 1
        for year in range(2016, 2021)
        for month in range(1, 13)
    ]
    facts = [
        fact(0, str(amount), date_id=date_id)
        for date_id, amount in zip(date_ids, sales)
        if amount
    ]
    design_matrix = np.column_stack([np.arange(72), np.tile(np.eye(12), (6, 1))])
    coeffs = np.linalg.lstsq(design_matrix[:60], sales, rcond=None)[0]
    forecast = values(
        store_sales_forecast(spark, sell(facts)),
        "month",
        "forecast_sales",
        "monthly_trend",
    )
    assert np.allclose(
        forecast,
        np.column_stack([range(1, 13), design_matrix[60:] @ coeffs, [coeffs[0]] * 12]),
    )


def test_purchase_amount_model_beats_mean_baseline(spark, data_dir, target):
    folder = f"{data_dir}/sf0.01"
    warehouse = Warehouse(spark, target)
    predictions = values(purchase_amount_model(spark, folder, target))
    labeled = purchases(folder).dropna(subset="amount").sort_values("sales_id")
    holdout = labeled[labeled.year > 2020]
    train_mean = labeled[labeled.year <= 2020].amount.mean()
    sales_ids, actual, predicted = np.array(predictions, float).T
    assert list(sales_ids) == list(holdout.sales_id) and np.allclose(
        actual, holdout.amount
    )

    mae = np.abs(actual - predicted).mean()
    baseline_mae = np.abs(actual - train_mean).mean()
    assert mae <= 0.8 * baseline_mae
    assert warehouse["purchase_amount_error"].first() == pytest.approx(
        (len(actual), mae, baseline_mae)
    )
    assert (
        len(
            PipelineModel.load(
                warehouse.path(warehouse.snapshot().commit.marks[MODEL_MARKER])
            ).stages
        )
        == 2
    )


def test_predictions_ignore_holdout_labels_and_handle_unseen_categories(spark, sell):
    holdout = [
        fact(0, amount, product, 20210105)
        for amount, product in zip(["1", "900", "1", "1"], "AABC")
    ]
    source = sell([fact(0, "10"), fact(0, "100", "B"), fact(0, None, "C"), *holdout])
    pred_a_low, pred_a_high, pred_b, pred_unseen = (
        row[2] for row in values(purchase_amount_model(spark, source))
    )
    assert pred_a_low == pred_a_high == pytest.approx(10, rel=0.01)
    assert pred_b == pytest.approx(100, rel=0.01)
    assert 10 < pred_unseen < 100


@pytest.mark.parametrize("amount", ["7", "0", "-99999999.99"])
def test_model_fits_single_training_row(spark, sell, amount):
    source = sell([fact(0, amount), fact(0, "1", date_id=20210105)])
    assert values(purchase_amount_model(spark, source), "predicted_amount") == [
        float(amount)
    ]


def test_model_handles_high_cardinality_categories(spark, sell, target):
    prices = np.random.default_rng(0).integers(1, 500, 4000)
    date_ids = (20200106, 20200706, 20210105)
    facts = [
        fact(0, str(price), f"P{index}", date_id)
        for index, price in enumerate(prices)
        for date_id in date_ids
    ]
    purchase_amount_model(spark, sell(facts), target)
    metrics = Warehouse(spark, target)["purchase_amount_error"].first()
    assert metrics.mean_absolute_error < 0.5 * metrics.baseline_error


@pytest.mark.parametrize("sample", [True, False])
def test_segmentation_converges_with_low_within_cluster_variance(
    spark, request, target, sample
):
    folder = (
        f"{request.getfixturevalue('data_dir')}/sf0.01"
        if sample
        else request.getfixturevalue("odd_folder")
    )
    customers, totals, segments = map(
        np.array, zip(*values(customer_segments(spark, folder, target)))
    )
    spending = (
        purchases(folder)
        .query("amount > 0")
        .groupby(["customer_id", "product_category"])
        .amount.sum()
        .unstack()
    )
    spend_matrix = spending.sort_index(axis=1).fillna(0).to_numpy()
    assert list(customers) == list(spending.index)
    assert np.allclose(spend_matrix.sum(1), totals.astype(float))

    profiles = spend_matrix / spend_matrix.sum(1, keepdims=True)
    assert set(segments) == set(range(6))
    centroids = np.array(
        [profiles[segments == segment].mean(0) for segment in range(6)]
    )
    sq_distances = ((profiles[:, None] - centroids) ** 2).sum(2)
    assigned_sq_distances = sq_distances[np.arange(len(customers)), segments]
    assert (assigned_sq_distances <= sq_distances.min(1) + 1e-12).mean() >= 0.98
    assert (
        assigned_sq_distances.sum() <= 0.7 * ((profiles - profiles.mean(0)) ** 2).sum()
    )
    assert np.allclose(
        [row[2] for row in values(Warehouse(spark, target)["segment_centres"])],
        centroids.ravel(),
    )


def test_six_imbalanced_profiles_get_distinct_segments(spark, sell):
    mix = {"G": Decimal("0.11"), "H": Decimal("0.22")}
    majority = [
        fact(0, key * weight, product, customer_id=key)
        for key in range(5, 60)
        for product, weight in mix.items()
    ]
    outliers = [
        fact(0, "1", product, customer_id=key) for key, product in enumerate("ABCDE")
    ]
    segments = [
        row[2] for row in values(customer_segments(spark, sell(majority + outliers)))
    ]
    assert sorted(segments[:6]) == list(range(6))
    assert set(segments[5:]) == {segments[5]}


@pytest.mark.parametrize("profiles", [1, 2, 3, 4, 5])
def test_fewer_than_k_profiles_get_distinct_segments(spark, sell, profiles):
    customers = range(2 * profiles)
    facts = [
        fact(0, 1 + key % profiles * i, f"P{i}", customer_id=key)
        for key in customers
        for i in range(14)
    ]
    segments = [row[2] for row in values(customer_segments(spark, sell(facts)))]
    assert segments[:profiles] == segments[profiles:] and set(segments) == set(
        range(profiles)
    )


def test_segmentation_separates_profiles_differing_only_in_rare_categories(spark, sell):
    common = [
        fact(0, "5", f"P{i}", customer_id=key) for key in range(7) for i in range(1000)
    ]
    rare = [fact(0, "1", f"rare {key}", customer_id=key) for key in range(7)]
    assert set(values(customer_segments(spark, sell(common + rare)), "segment")) == set(
        range(6)
    )
