"""Model tests covering holdout accuracy, temporal data leakage, and degenerate input."""

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import year, zeroifnull

from tallyhouse.models import queries
from tallyhouse.models.charge_failure import (
    predict_charge_failures,
    with_invoice_history,
)
from tallyhouse.models.forecast import forecast_revenue
from tallyhouse.models.segments import segment_centres, segment_customers
from tallyhouse.models.suspicion import compute_anomaly_scores
from tallyhouse.schemas import CHARGES, LINE_ITEMS, PRICES
from tallyhouse.sources.dataset import Dataset
from tests.compare import assert_rows_equal, connect_duckdb


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    labels = labels.astype(bool)
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.mark.parametrize("data", ["small_data", "large_data"])
def test_failure_model_meets_auc_threshold_and_is_calibrated(spark, request, data):
    data_dir = request.getfixturevalue(data)
    predictions = queries.charge_failure_model(spark, data_dir).toPandas()
    holdout_sql = """
        SELECT id, status = 'failed' FROM charges WHERE status IN ('succeeded', 'failed') AND created >= '2023-11-01'
    """
    assert_rows_equal(
        zip(predictions.id, predictions.failed),
        connect_duckdb(data_dir).sql(holdout_sql).fetchall(),
    )
    assert area_under_curve(predictions.failed, predictions.failure_probability) >= 0.72
    assert predictions.failure_probability.mean() == pytest.approx(
        predictions.failed.mean(), abs=0.06
    )


def test_invoice_history_uses_only_strictly_earlier_charges_of_same_invoice(frame):
    noon = datetime(2023, 5, 1, 12)
    later = datetime(2023, 5, 1, 13)
    attempts = [
        ("a", "failed", "i", noon),
        ("b", "failed", "i", noon),
        ("c", "succeeded", "i", later),
    ]
    attempts += [
        ("d", "failed", None, noon),
        ("e", "failed", None, later),
        ("f", "failed", "j", later),
    ]
    history_df = with_invoice_history(
        frame([(*attempt, "usd", 5) for attempt in attempts], CHARGES.schema)
    )
    assert_rows_equal(
        history_df.select("id", zeroifnull("earlier_failures"), "latest.failed"),
        [(key, 2, True) if key == "c" else (key, 0, None) for key in "abcdef"],
    )


@pytest.mark.parametrize(
    ("past", "expected"), [([], 0.5), (["failed"], 1.0), (["succeeded"] * 2, 0.0)]
)
def test_failure_model_falls_back_to_base_rate_without_both_classes(
    frame, tmp_path, past, expected
):
    rows = [
        (str(n), status, None, datetime(2023, 1, 1), "usd", 5)
        for n, status in enumerate(past)
    ]
    df = frame(
        [*rows, ("new", "failed", None, datetime(2024, 1, 1), None, None)],
        CHARGES.schema,
    )
    assert_rows_equal(
        predict_charge_failures(df, datetime(2023, 6, 1), str(tmp_path)),
        [("new", True, expected)],
    )


@pytest.mark.parametrize(
    ("data", "least"), [("small_data", 0.65), ("large_data", 0.75)]
)
def test_delinquency_model_meets_auc_threshold(spark, request, data, least):
    predictions = (
        queries.customer_delinquency_model(spark, request.getfixturevalue(data))
        .toPandas()
        .dropna()
    )
    assert area_under_curve(predictions.delinquent, predictions.risk) >= least


@pytest.mark.parametrize(
    "model", [queries.charge_failure_model, queries.customer_delinquency_model]
)
def test_edge_case_rows_get_valid_probabilities(spark, hostile_data, hot_keys, model):
    predictions = model(spark, hostile_data).collect()
    assert predictions and len({row.id for row in predictions}) == len(predictions)
    assert all(0 <= row[2] <= 1 for row in predictions)


@pytest.mark.parametrize(("data", "most"), [("small_data", 1.15), ("large_data", 0.9)])
def test_forecast_error_is_bounded_relative_to_mean_baseline(
    spark, request, data, most
):
    data_dir = request.getfixturevalue(data)
    daily_df = queries.revenue_forecast(spark, data_dir)
    expected_sql = """
        SELECT currency, day::DATE, coalesce(sum(amount) FILTER (created::DATE = day), 0)::BIGINT,
               coalesce(sum(amount) FILTER (created::DATE BETWEEN '2023-12-04' AND '2023-12-31'), 0) / 28
        FROM (SELECT *, unnest(range(DATE '2024-01-01', DATE '2024-01-29', INTERVAL 1 DAY)) AS day FROM charges)
        WHERE status = 'succeeded' AND amount IS NOT NULL AND currency IS NOT NULL
        GROUP BY currency, day HAVING min(created) < '2024-01-01'
    """
    assert_rows_equal(
        daily_df.drop("forecast"), connect_duckdb(data_dir).sql(expected_sql).fetchall()
    )
    daily_df = daily_df.toPandas()
    assert (daily_df.forecast - daily_df.actual).abs().sum() <= most * (
        daily_df.baseline - daily_df.actual
    ).abs().sum()


def test_forecast_ignores_future_data_and_is_non_negative(spark, hostile_data):
    charges_df = Dataset(spark, hostile_data).stored(CHARGES)
    start = date(2024, 1, 1)
    forecast = forecast_revenue(charges_df, start).drop("actual").collect()
    assert_rows_equal(
        forecast_revenue(charges_df.where(year("created") < 2024), start).drop(
            "actual"
        ),
        forecast,
    )
    assert forecast and all(0 <= row.forecast < float("inf") for row in forecast)


def test_forecast_learns_weekly_seasonality_despite_outlier(frame):
    days = [datetime(2023, 1, 2) + timedelta(days=n) for n in range(364)]
    rows = [
        (f"{d}/{n}", "succeeded", None, d, "usd", 100)
        for d in days
        for n in range(2 if d.weekday() > 4 else 8)
    ]
    rows.append(("freak", "succeeded", None, days[-3], "usd", 2**53))
    for row in forecast_revenue(
        frame(rows, CHARGES.schema), date(2024, 1, 1)
    ).collect():
        assert row.forecast == pytest.approx(
            200 if row.forecast_date.weekday() > 4 else 800, rel=0.05
        )


@pytest.mark.parametrize("data", ["small_data", "large_data"])
def test_segments_explain_most_variance(spark, request, data):
    data_dir = request.getfixturevalue(data)
    customers = queries.customer_segments(spark, data_dir).toPandas()
    rfm_sql = f"""
        SELECT customer_id, DATE '2024-01-30' - max(created)::DATE, count(*), sum(amount)
        FROM (SELECT DISTINCT id, customer_id, created, amount FROM export_charges
              WHERE folder_name = '{Dataset(spark, data_dir).newest_folder}' AND mode_name = 'livemode'
                AND status = 'succeeded' AND currency = 'cad' AND amount > 0 AND created < '2024-01-31')
        WHERE id IS NOT NULL AND customer_id IS NOT NULL GROUP BY customer_id
    """
    assert_rows_equal(
        customers.drop(columns="segment").itertuples(index=False),
        connect_duckdb(data_dir).sql(rfm_sql).fetchall(),
    )
    log_features = np.log1p(customers[["recency_days", "payments", "spend"]])
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    residuals = scaled_features - scaled_features.groupby(customers.segment).transform(
        "mean"
    )
    assert set(customers.segment) == set(range(5))
    assert (residuals**2).sum().sum() <= 0.3 * (scaled_features**2).sum().sum()


def test_identical_customers_form_one_segment(frame):
    schema = "customer_id string, recency_days int, payments long, spend long"
    rfm_df = frame([(f"c{n}", 3, 1, 50) for n in range(7)], schema)
    centres = segment_centres(segment_customers(rfm_df)).collect()
    assert [(row.segment, row.customers, row.centre) for row in centres] == [
        (0, 7, [0, 0, 0])
    ]


@pytest.mark.parametrize("data", ["small_data", "hostile_data"])
def test_implied_amounts_have_near_optimal_loss(spark, request, data):
    data_dir = request.getfixturevalue(data)
    fitted = (
        queries.implied_price_amounts(spark, data_dir).toPandas().set_index("price_id")
    )
    observed_sql = """
        SELECT c.id, amount, price_id FROM charges c JOIN invoice_line_items USING (invoice_id)
        WHERE status = 'succeeded' AND currency = 'usd' AND amount > 0 AND price_id IS NOT NULL
    """
    lines = pd.DataFrame(
        connect_duckdb(data_dir).sql(observed_sql).fetchall(),
        columns=["id", "amount", "price_id"],
    )
    design = pd.crosstab(lines.id, lines.price_id)
    assert fitted.observations.to_dict() == (design > 0).sum().to_dict()
    matrix = design.to_numpy(float)
    amounts = lines.groupby("id").amount.first().to_numpy(float)

    def loss(prices: np.ndarray) -> float:
        return ((matrix @ prices - amounts) ** 2).sum() + 0.1 * prices @ prices

    exact_solution = np.linalg.solve(
        matrix.T @ matrix + 0.1 * np.eye(matrix.shape[1]), matrix.T @ amounts
    )
    assert loss(fitted.implied_amount[design.columns].to_numpy()) <= 1.05 * loss(
        exact_solution
    )


def test_injected_anomalies_rank_first_with_expected_reasons(frame, hot_keys):
    noon = datetime(2023, 1, 2, 12)
    charges = {
        f"c{n}": (noon + timedelta(days=n), 4000 + 10 * n, f"p{n % 2}")
        for n in range(210)
    }
    charges |= {
        "amount": (noon - timedelta(days=1), 9_000_000, "p0"),
        "timing": (noon.replace(hour=3), 5000, "p1"),
        "product": (noon - timedelta(days=2), 5000, "rare"),
    }
    rows = [
        (key, "succeeded", key, created, "usd", amount)
        for key, (created, amount, _) in charges.items()
    ]
    scored_df = compute_anomaly_scores(
        frame([*rows, ("blank", *[None] * 5)], CHARGES.schema),
        frame(
            [(key, key, price) for key, (_, _, price) in charges.items()],
            LINE_ITEMS.schema,
        ),
        frame([(price, price) for price in ("p0", "p1", "rare")], PRICES.schema),
    )
    ranked = scored_df.orderBy("review_rank").collect()
    assert [row.review_rank for row in ranked] == list(range(1, len(charges) + 2))
    assert [row.score for row in ranked] == sorted(
        (row.score for row in ranked), reverse=True
    )
    assert all(row.id == row.main_reason for row in ranked[:3])


def test_forecast_is_stable_as_history_grows_and_uses_full_history(frame):
    def forecast_total(daily_counts: list[int]) -> float:
        days = (
            datetime(2024, 1, 1) - timedelta(days=days_ago)
            for days_ago in range(len(daily_counts), 0, -1)
        )
        timestamps = (
            day for day, count in zip(days, daily_counts) for _ in range(count)
        )
        rows = [("c", "succeeded", None, created, "usd", 100) for created in timestamps]
        return (
            forecast_revenue(frame(rows, CHARGES.schema), date(2024, 1, 1))
            .agg(F.sum("forecast"))
            .first()[0]
        )

    increasing_counts = [*range(1, 57)]
    assert forecast_total(increasing_counts[1:]) == pytest.approx(
        forecast_total(increasing_counts), rel=0.01
    )
    assert (
        forecast_total([50] + [5] * 399)
        < forecast_total([5] * 400)
        == pytest.approx(28 * 500)
    )
