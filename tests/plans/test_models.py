"""Tests for the fraud models against an independent maximum-likelihood fit and holdout metrics."""

import logging
from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pytest
from remitlake.functions import utc
from remitlake.plans.model import logistic
from remitlake.plans.model.selection import fraud_model_selection
from remitlake.sources.tables import read_table
from tests import rows as make
from tests.support import (
    run_reference_sql,
    read_source_rows,
    group_by_key,
    index_by_key,
    collect_rows,
    run_sql,
    write_lake,
)

START = make.parse_utc("2025-10-02")
CUT = make.parse_utc("2025-12-24 23:00")


def with_features(lake: str, transfers_sql: str, cutoff: datetime) -> list[dict]:
    return run_sql(
        lake,
        f"""WITH history AS (
              SELECT customer_sk, count(*) AS transfers, avg(fraud_score) AS mean_score,
                count(*) FILTER (fraud_score > 0.8) AS alerts
              FROM transaction_fact WHERE ingestion_timestamp < '{cutoff}' GROUP BY 1)
            SELECT t.*, coalesce(fraud_score > 0.8, false)::INT AS label,
              [1, amount_eur::DOUBLE, hour(ingestion_timestamp),
               coalesce(current_residency_cd = 'BR', false)::INT, coalesce(transfers, 0),
               coalesce(mean_score, 0), coalesce(alerts, 0)] AS features
            FROM ({transfers_sql}) t JOIN customer_dim USING (customer_sk)
            LEFT JOIN history USING (customer_sk)
            WHERE valid_to IS NULL AND ingestion_timestamp IS NOT NULL""",
    ).to_pylist()


def split(
    lake: str, start: datetime = START, cutoff: datetime = CUT
) -> tuple[list, list]:
    rows = with_features(lake, "FROM transaction_fact", cutoff)
    training = [row for row in rows if start <= row["ingestion_timestamp"] < cutoff]
    return training, [row for row in rows if row["ingestion_timestamp"] >= cutoff]


def column_to_array(rows: list[dict], column: str) -> np.ndarray:
    return np.array([row[column] for row in rows], dtype=float)


def predict(rows: list[dict], weights: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -column_to_array(rows, "features") @ weights))


def log_loss(rows: list[dict], weights: np.ndarray) -> float:
    margin = column_to_array(rows, "features") @ weights
    return np.mean(np.logaddexp(0, margin) - column_to_array(rows, "label") * margin)


def fit_reference_weights(rows: list[dict]) -> np.ndarray:
    """Fit logistic regression weights using damped Newton's method with a step size of 0.5."""
    x = column_to_array(rows, "features")
    weights = np.zeros(7)
    for _ in range(60):
        p = predict(rows, weights)
        hessian = (x.T * p * (1 - p)) @ x
        weights += (
            np.linalg.solve(hessian, x.T @ (column_to_array(rows, "label") - p)) / 2
        )
    return weights


def auc(labels: np.ndarray, scores: np.ndarray) -> float:
    return np.mean(np.sign(scores[labels == 1, None] - scores[labels == 0])) / 2 + 0.5


def assert_scores(
    result, key: str, rows: list[dict], weights: np.ndarray, within: float
) -> None:
    expected = dict(zip([row[key] for row in rows], predict(rows, weights)))
    assert index_by_key(result, key, "probability") == pytest.approx(
        expected, abs=within
    )


def test_holdout_week_metrics_match_reference(spark, sample_lake):
    training, holdout = split(sample_lake)
    labels = column_to_array(holdout, "label")
    scores = predict(holdout, fit_reference_weights(training))
    [report] = collect_rows(logistic.fraud_model_evaluate(spark, sample_lake))
    assert report == {
        "train_rows": len(training),
        "test_rows": len(holdout),
        "test_positives": labels.sum(),
        "true_positives": labels[scores > 0.5].sum(),
        "false_positives": (1 - labels[scores > 0.5]).sum(),
        "precision": pytest.approx(labels[scores > 0.5].mean()),
        "recall": pytest.approx((scores[labels == 1] > 0.5).mean()),
        "auc": pytest.approx(auc(labels, scores), abs=1e-4),
        "meets_target": True,
    }


def test_each_month_is_scored_by_model_trained_on_prior_90_days(
    spark, sample_lake, target
):
    scores = collect_rows(
        logistic.fraud_model_monthly_retrain(spark, sample_lake, target)
    )
    by_month = group_by_key(scores, lambda row: row["model_month"])
    assert sorted(by_month) == [date(2025, month, 1) for month in range(7, 13)]
    recorded_auc = index_by_key(
        read_table(spark, target, "monthly_model_quality"), "model_month", "auc"
    )
    for month, scored in by_month.items():
        cutoff = utc.start_of_day(month)
        training, holdout = split(sample_lake, cutoff - timedelta(days=90), cutoff)
        month_rows = [
            row
            for row in holdout
            if utc.month_start(row["ingestion_timestamp"]) == month
        ]
        assert_scores(
            scored,
            "transaction_sk",
            month_rows,
            fit_reference_weights(training),
            within=1e-3,
        )
        expected_auc = auc(
            column_to_array(scored, "fraud_label"),
            column_to_array(scored, "probability"),
        )
        assert recorded_auc[month] == pytest.approx(expected_auc)
        assert Path(target, f"fraud_model_{month:%Y_%m}", "version=0").is_dir()


def test_retrain_alerts_on_low_auc_and_skips_month_without_history(
    spark, hostile_lake, target, caplog
):
    with caplog.at_level(logging.WARNING):
        logistic.fraud_model_monthly_retrain(spark, hostile_lake, target, months=4)
    alerts = index_by_key(
        read_table(spark, target, "monthly_model_quality"), "model_month", "alert"
    )
    assert alerts[date(2025, 12, 1)] and alerts[date(2025, 9, 1)]
    assert "2025-12-01 has an AUC of only" in caplog.text
    assert "No fraud model for 2025-09-01" in caplog.text


def test_training_without_positive_labels_gives_finite_coefficients(spark, source):
    facts = [make.fact(key, ingestion_timestamp=START) for key in range(5)]
    write_lake(source, transaction_fact=facts, customer_dim=[make.customer_version(1)])
    terms = collect_rows(logistic.fraud_model_train(spark, source))
    assert np.isfinite(column_to_array(terms, "coefficient")).all()


def test_selects_best_model_without_holdout_label_leakage(
    spark, sample_lake, source, target
):
    labelled = [
        row
        for row in collect_rows(run_reference_sql(sample_lake, "judged_facts"))
        if row["ingestion_timestamp"]
    ]
    holdout = [
        row
        for row in labelled
        if row["ingestion_timestamp"] >= make.parse_utc("2025-12-01")
    ]
    holdout_keys = index_by_key(holdout, "transaction_sk").keys()
    scored = collect_rows(fraud_model_selection(spark, sample_lake, target))
    assert index_by_key(scored, "transaction_sk").keys() == holdout_keys

    auc_by_model = index_by_key(
        read_table(spark, target, "model_candidates"), "model_name", "auc"
    )
    [best_model] = {row["model_name"] for row in scored}
    assert len(auc_by_model) == 3 and auc_by_model[best_model] == max(
        auc_by_model.values()
    )
    baseline_auc = auc(
        column_to_array(holdout, "fraud"),
        np.nan_to_num(column_to_array(holdout, "fraud_score")),
    )
    assert (
        auc(
            column_to_array(scored, "confirmed_fraud"),
            column_to_array(scored, "probability"),
        )
        > baseline_auc - 0.03
    )

    reviews = [
        (
            review | {"verdict": "FRAUD"}
            if review["transaction_sk"] in holdout_keys
            else review
        )
        for review in read_source_rows(sample_lake, "fraud_reviews")
    ]
    facts = read_source_rows(sample_lake, "transaction_fact")
    write_lake(source, transaction_fact=facts, fraud_reviews=reviews)
    rerun_scores = index_by_key(
        fraud_model_selection(spark, source), "transaction_sk", "probability"
    )
    assert rerun_scores == pytest.approx(
        index_by_key(scored, "transaction_sk", "probability")
    )
