"""Evaluate models on held-out data and check for leakage of data from after the training cutoff."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when

from ledgerflow.analytics.lifecycle import settlement_waits
from ledgerflow.catalog import read_sql
from ledgerflow.cli import main
from ledgerflow.days import DayRange
from ledgerflow.models import churn, queries, settlement
from ledgerflow.models.anomalies import score_anomalies
from ledgerflow.models.features import history_before
from ledgerflow.models.forecast import forecast_daily_volume
from ledgerflow.schema import DDS_OPERATIONS
from ledgerflow.sources.warehouse import load
from tests.awkward import generate_edge_case_tables
from tests.comparison import assert_matches_sql, connect
from tests.rows import at, make_dataframe, payment, make_uuid, write_tables

# Maps (query, prediction column) to the reference SQL that exactly reproduces the remaining columns.
FACTS = {
    (queries.blocked_payment_risk, "risk"): "operation_outcomes",
    (queries.settlement_time_model, "predicted_seconds"): "actual_waits",
    (queries.sender_churn_model, "churn_score"): "churned_senders",
    (queries.daily_volume_forecast, "forecast"): "actual_daily_volume",
    (queries.sender_segments, "segment"): "sender_type_shares",
}


def area_under_curve(scores: pd.Series, is_positive: pd.Series) -> float:
    return (scores.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


@pytest.mark.parametrize("history", ["awkward", "hardly any"])
@pytest.mark.parametrize(("query", "prediction"), FACTS)
def test_predictions_are_finite_and_other_columns_match_sql(
    spark, tmp_path, history, query, prediction
):
    minimal_rows = [
        payment(1, "2022-11-30"),
        payment(2, "2022-12-01", status="queued", amount=-(2**63)),
    ]
    data_dir = write_tables(
        tmp_path,
        (
            generate_edge_case_tables(seed=4)
            if history == "awkward"
            else {DDS_OPERATIONS: minimal_rows}
        ),
    )
    result_df = query(spark, data_dir)
    assert_matches_sql(
        result_df.drop(prediction),
        read_sql("ledgerflow.models", FACTS[query, prediction]),
        data_dir,
    )
    assert (
        result_df.toPandas()[prediction]
        .between(0, 1 if prediction in ("risk", "churn_score") else 1e9)
        .all()
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_blocked_operations_get_higher_risk_scores(spark, data_root, scale):
    labeled_pdf = (
        queries.blocked_payment_risk(spark, str(data_root / scale)).toPandas().dropna()
    )
    assert area_under_curve(labeled_pdf.risk, labeled_pdf.outcome == 1) >= 0.70


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_settlement_model_beats_median_baseline(spark, data_root, scale):
    data_dir = str(data_root / scale)
    training_waits_df = settlement_waits(
        history_before(load(spark, data_dir, DDS_OPERATIONS), queries.CUTOFF)
    )
    (median,) = training_waits_df.agg(F.median("wait_seconds")).first()
    settled_pdf = queries.settlement_time_model(spark, data_dir).toPandas().dropna()

    def mean_absolute_log_error(predicted):
        return (np.log1p(settled_pdf.actual_seconds) - np.log1p(predicted)).abs().mean()

    assert mean_absolute_log_error(
        settled_pdf.predicted_seconds
    ) <= 0.7 * mean_absolute_log_error(median)


@pytest.mark.parametrize(("scale", "least"), [("sf0.01", 0.65), ("sf0.1", 0.72)])
def test_churned_senders_get_higher_churn_scores(spark, data_root, scale, least):
    senders_pdf = queries.sender_churn_model(spark, str(data_root / scale)).toPandas()
    assert area_under_curve(senders_pdf.churn_score, senders_pdf.churned) >= least


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_segments_have_low_variance_and_assign_senders_to_nearest_centroid(
    spark, data_root, scale
):
    senders_pdf = queries.sender_segments(spark, str(data_root / scale)).toPandas()
    features = senders_pdf.filter(like="_share")
    centroids = features.groupby(senders_pdf.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assigned_distances = squared_distances[
        np.arange(len(senders_pdf)), senders_pdf.segment
    ]
    assert (assigned_distances <= squared_distances.min(axis=1)).mean() >= 0.98
    assert (
        assigned_distances.sum()
        <= 0.4 * ((features - features.mean()) ** 2).to_numpy().sum()
    )


@pytest.mark.parametrize(("scale", "most"), [("sf0.01", 1.2), ("sf0.1", 0.8)])
def test_forecast_error_against_per_currency_mean_baseline(
    spark, data_root, scale, most
):
    data_dir = str(data_root / scale)
    sql = read_sql("ledgerflow.models", "mean_daily_volume")
    forecast_pdf = queries.daily_volume_forecast(spark, data_dir).toPandas()
    baseline = forecast_pdf.currency_code.map(
        dict(connect(data_dir).sql(sql).fetchall())
    )
    assert (forecast_pdf.forecast - forecast_pdf.actual).abs().sum() <= most * (
        baseline - forecast_pdf.actual
    ).abs().sum()


def test_forecast_captures_weekly_seasonality_and_ignores_outlier(spark):
    def get_daily_volume(day):
        return 400 if day == at("2022-10-21") else 10 if day.weekday() >= 5 else 30

    days = [at("2022-10-03") + timedelta(days=n) for n in range(35)]
    operations_df = make_dataframe(
        spark,
        DDS_OPERATIONS,
        [payment(n, day) for day in days for n in range(get_daily_volume(day))],
    )
    forecast_pdf = forecast_daily_volume(
        operations_df, DayRange(date(2022, 10, 3), date(2022, 10, 30)), 7
    ).toPandas()
    assert len(forecast_pdf) == 7
    assert list(forecast_pdf.forecast) == pytest.approx(list(forecast_pdf.actual))


@pytest.mark.parametrize(
    ("query", "fact", "cutoff", "change"),
    [
        (
            queries.blocked_payment_risk,
            "outcome",
            queries.CUTOFF,
            {"status": "blocked"},
        ),
        (
            queries.settlement_time_model,
            "actual_seconds",
            queries.CUTOFF,
            {"status": "reversed"},
        ),
        (
            queries.sender_churn_model,
            "churned",
            queries.CUTOFF,
            {"account_number_from": 7001},
        ),
        (
            queries.daily_volume_forecast,
            "actual",
            date(2022, 12, 18),
            {"status": "blocked"},
        ),
    ],
)
def test_post_cutoff_outcomes_do_not_leak_into_predictions(
    spark, data_root, tmp_path, query, fact, cutoff, change
):
    data_dir = str(data_root / "sf0.01")
    is_future_outcome = DayRange(first=cutoff).covers("transaction_dt") & (
        col("status") != "queued"
    )
    overrides = {
        name: when(is_future_outcome, value).otherwise(col(name))
        for name, value in change.items()
    }
    load(spark, data_dir, DDS_OPERATIONS).withColumns(overrides).write.parquet(
        str(tmp_path / "dds_operations.parquet")
    )
    before, after = (
        sorted(query(spark, input_dir).drop(fact).collect())
        for input_dir in (data_dir, str(tmp_path))
    )
    assert before == after


def test_cli_scores_with_saved_model(spark, warehouse, tmp_path):
    training_rows = [
        (
            payment(n, status="blocked", transaction_type="cash_out")
            if n % 2
            else payment(n)
        )
        for n in range(40)
    ]
    scoring_rows = [
        payment(50, "2022-11-01", status="queued", transaction_type="cash_out"),
        payment(51, "2022-11-01"),
    ]
    warehouse[DDS_OPERATIONS].reset(
        make_dataframe(spark, DDS_OPERATIONS, training_rows + scoring_rows)
    )
    cli_args = [
        "risk",
        "--warehouse",
        warehouse.root,
        "--day",
        "2022-11-01",
        "--model-path",
        str(tmp_path / "model"),
    ]
    main(["train", *cli_args])
    main(["score", *cli_args, "--output", str(tmp_path / "scores")])
    high_risk_row, low_risk_row = sorted(
        spark.read.parquet(str(tmp_path / "scores")).collect()
    )
    assert low_risk_row.risk < 0.1 and high_risk_row.risk > 0.9


def test_injected_outliers_get_highest_anomaly_scores(spark, hot_keys):
    def make_baseline_payment(n, time_of_day="12:00", **overrides):
        timestamp = at(f"2022-10-01 {time_of_day}") + timedelta(days=n % 60)
        return payment(n, timestamp, **{"amount": 80 + n % 40, **overrides})

    outliers = {
        "amount": make_baseline_payment(901, amount=5_000_000),
        "hour": make_baseline_payment(902, "03:00"),
        "country": make_baseline_payment(903, country="ysmark"),
        "recipient": make_baseline_payment(904, recipient=77),
    }
    distinct_recipient_payments = [
        make_baseline_payment(n, sender=2, recipient=n) for n in range(200, 300)
    ]
    cold_start_payment = make_baseline_payment(500, sender=3, amount=10**9)
    rows = [
        *map(make_baseline_payment, range(100)),
        *outliers.values(),
        *distinct_recipient_payments,
        cold_start_payment,
    ]
    scores = (
        score_anomalies(make_dataframe(spark, DDS_OPERATIONS, rows))
        .orderBy(desc("anomaly_score"))
        .collect()
    )
    assert len(scores) == len(rows)
    assert {row.main_reason: row.operation_id for row in scores[:4]} == {
        feature: row["operation_id"] for feature, row in outliers.items()
    }
    assert scores[3].anomaly_score > 10 * scores[4].anomaly_score
    assert (
        next(row for row in scores if row.operation_id == make_uuid(500)).anomaly_score
        == 0
    )


def test_churn_model_trains_on_all_months_before_cutoff(spark, tmp_path):
    churned_rows = [payment(sender, "2021-01-02", sender) for sender in range(1, 21)]
    retained_rows = [
        payment(sender, day, sender)
        for sender in range(21, 41)
        for day in ("2021-01-30", "2021-02-02")
    ]
    scoring_rows = [payment(50, "2022-11-02", 50), payment(51, "2022-11-29", 51)]
    operations_df = make_dataframe(
        spark, DDS_OPERATIONS, churned_rows + retained_rows + scoring_rows
    )
    model_path = str(tmp_path / "model")
    churn.train_churn_model(operations_df, date(2022, 11, 1), model_path)
    scores = dict(
        churn.score_churn(operations_df, date(2022, 11, 1), model_path)
        .drop("churned")
        .collect()
    )
    assert scores[50] > 0.8 and scores[51] < 0.2


def test_settlement_predictions_are_not_capped(spark, tmp_path):
    slow_settlements = [
        row
        for n in range(200)
        for row in (payment(n, "2019-01-01", status="queued"), payment(n, "2022-01-01"))
    ]
    operations_df = make_dataframe(
        spark,
        DDS_OPERATIONS,
        [*slow_settlements, payment(999, "2022-12-06", status="queued")],
    )
    settlement.train_settlement_model(
        operations_df, queries.CUTOFF, str(tmp_path / "model")
    )
    predictions_df = settlement.predict_settlement(
        operations_df, queries.CUTOFF, str(tmp_path / "model")
    )
    assert predictions_df.first().predicted_seconds > 2 * 365 * 86_400
