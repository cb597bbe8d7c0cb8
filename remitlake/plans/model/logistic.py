"""Logistic regression model that predicts fraud alerts from amount, hour, residency and history."""

import logging
import math
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import partial
from typing import Self

import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from remitlake import clock, policy
from remitlake.functions import utc
from remitlake.functions.measures import is_true
from remitlake.functions.risk import fraud_label
from remitlake.operators.joins import union_all
from remitlake.operators.statistics import classifier_metrics
from remitlake.plans.model.features import HISTORY_LAG, TRAINING_DAYS, with_history
from remitlake.plans.model.store import (
    ModelStore,
    EmptyTrainingSetError,
    require_examples,
    with_probability,
)
from remitlake.schemas import BIGINT, DATE, DOUBLE, INT, build_struct
from remitlake.session import run_concurrently, stage_as_parquet
from remitlake.sources import star
from remitlake.sources.tables import Table, resolve_target_folder

log = logging.getLogger(__name__)

MODEL_NAME = "fraud_model"
FEATURES = (
    "amount_eur",
    "hour_of_day",
    "resident_br",
    "history_tx_count",
    "history_avg_score",
    "history_fraud_count",
)
DECISION_THRESHOLD = 0.5

# Single-class training data gives an infinite intercept. At this logit, probabilities round to 0 or 1.
_SATURATION_LOGIT = 40.0

_MONTHLY_SCORES_SCHEMA = build_struct(
    transaction_sk=BIGINT, model_month=DATE, fraud_label=INT, probability=DOUBLE
)


@dataclass(frozen=True)
class Split:
    """Time-based split that trains on ``[start, cut)`` and holds out all data from ``cut`` onward."""

    start: datetime
    cut: datetime

    @classmethod
    def ending(cls, now: datetime) -> Self:
        """Create a split over the last 90 days, holding out the last week."""
        return cls(
            utc.start_of_day(utc.date_of(now) - timedelta(TRAINING_DAYS)),
            now - HISTORY_LAG,
        )

    @classmethod
    def before(cls, day: date) -> Self:
        """Create a split that trains on the 90 days before ``day``."""
        return cls(
            utc.start_of_day(day - timedelta(TRAINING_DAYS)), utc.start_of_day(day)
        )

    @property
    def is_training(self) -> Column:
        return (F.col("ingestion_timestamp") >= self.start) & ~self.is_held_out

    @property
    def is_held_out(self) -> Column:
        return F.col("ingestion_timestamp") >= self.cut


def build_customer_features(
    fact: DataFrame, versions: DataFrame, **cutoffs: datetime
) -> DataFrame:
    """Build features for each customer version as of each cutoff."""
    score = F.col("fraud_score")
    cleaned_fact = fact.withColumn(
        "fraud_score", F.when(F.abs(score) < math.inf, score)
    )
    is_br_resident = is_true(F.col("current_residency_cd") == "BR").alias("resident_br")
    customers = versions.select(
        "customer_sk", "customer_id", "valid_from", "valid_to", is_br_resident
    )
    return stage_as_parquet(with_history(customers, cleaned_fact, **cutoffs))


def with_transfer_features(transfers: DataFrame, timestamp_col: str) -> DataFrame:
    """Add the ``hour_of_day`` feature, derived from ``timestamp_col`` in UTC."""
    return transfers.withColumn("hour_of_day", utc.hour(timestamp_col))


def build_examples(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Build labeled examples by joining transfers to the output of :func:`build_customer_features`."""
    timestamp_col = "ingestion_timestamp"
    label = fraud_label().alias("fraud_label")
    transfers = fact.select(
        "transaction_sk", "customer_sk", timestamp_col, "amount_eur", label
    )
    features = customers.drop("customer_id", "valid_from", "valid_to")
    return with_transfer_features(transfers, timestamp_col).join(
        features, "customer_sk"
    )


def fit(train_df: DataFrame) -> PipelineModel:
    """Fit an unweighted, unregularized logistic regression by maximum likelihood."""
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LogisticRegression(labelCol="fraud_label", family="binomial"),
    ]
    return Pipeline(stages=stages).fit(require_examples(train_df))


def _load_examples_since(
    spark: SparkSession, source: str, start: datetime, **cutoffs: datetime
) -> DataFrame:
    fact = star.read_facts(spark, source)
    customers = build_customer_features(
        fact, star.read_customers(spark, source).open(), **cutoffs
    )
    return stage_as_parquet(
        build_examples(fact.filter(F.col("ingestion_timestamp") >= start), customers)
    )


def fraud_model_train(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    now: datetime | None = None,
) -> DataFrame:
    """Train and save the model, and return its coefficients on the original feature scale."""
    now = now or clock.now(spark)
    split = Split.ending(now)
    examples = _load_examples_since(spark, source, split.start, history=split.cut)
    train_df = examples.filter(split.is_training)
    model = fit(train_df)
    ModelStore(spark, resolve_target_folder(spark, target), MODEL_NAME).save(model)

    lr_model = model.stages[-1]
    intercept = lr_model.intercept
    if math.isinf(intercept):
        intercept = math.copysign(_SATURATION_LOGIT, intercept)
    terms = [
        F.struct(F.lit(term).alias("term"), F.lit(float(value)).alias("coefficient"))
        for term, value in [
            ("intercept", intercept),
            *zip(FEATURES, lr_model.coefficients),
        ]
    ]
    row_count_df = train_df.agg(F.count("*").alias("training_rows"))
    return row_count_df.select(F.inline(F.array(*terms)), "training_rows")


def fraud_model_evaluate(
    spark: SparkSession, source: str, *, now: datetime | None = None
) -> DataFrame:
    """Fit the model and measure its precision, recall and AUC on the held-out last week."""
    now = now or clock.now(spark)
    split = Split.ending(now)
    examples = _load_examples_since(spark, source, split.start, history=split.cut)
    train_df = examples.filter(split.is_training)
    predictions = with_probability(fit(train_df), examples.filter(split.is_held_out))
    return classifier_metrics(
        predictions, "fraud_label", "probability", DECISION_THRESHOLD
    ).select(
        F.lit(train_df.count()).cast("bigint").alias("train_rows"),
        F.col("examples").alias("test_rows"),
        F.col("positives").alias("test_positives"),
        "true_positives",
        "false_positives",
        "precision",
        "recall",
        "auc",
        is_true(F.col("auc") > policy.AUC_TARGET).alias("meets_target"),
    )


def fraud_model_batch_score(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    now: datetime | None = None,
) -> DataFrame:
    """Score the last week into ``batch_scores`` with the saved model, training one if none exists."""
    now = now or clock.now(spark)
    target = resolve_target_folder(spark, target)
    split = Split.ending(now)
    examples = _load_examples_since(spark, source, split.start, history=split.cut)
    model = ModelStore(spark, target, MODEL_NAME).load_or_train(
        lambda: fit(examples.filter(split.is_training))
    )
    predicted_label = (
        (F.col("probability") > DECISION_THRESHOLD).cast("int").alias("predicted_label")
    )
    predictions = with_probability(model, examples.filter(split.is_held_out))
    scores_table = Table(spark, target, "batch_scores")
    scores_table.replace(
        predictions.select(
            "transaction_sk", "fraud_label", "probability", predicted_label
        )
    )
    return scores_table.read()


def fraud_model_monthly_retrain(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    today: date | None = None,
    months: int = 6,
) -> DataFrame:
    """Train a model as of the start of each recent month, and score that month with it.

    Models are saved as ``fraud_model_<yyyy_mm>``. ``monthly_model_quality`` records each month's
    AUC. Months below the AUC target or without a model are flagged there and logged as warnings.
    """
    today = today or clock.today(spark)
    target = resolve_target_folder(spark, target)
    cutoffs = [utc.month_start(today, -months_ago) for months_ago in range(months)]
    splits = {
        f"{MODEL_NAME}_{cutoff:%Y_%m}": Split.before(cutoff) for cutoff in cutoffs
    }
    start = min(split.start for split in splits.values())
    examples = _load_examples_since(
        spark, source, start, **{name: s.cut for name, s in splits.items()}
    )

    def train_and_score(name: str) -> DataFrame | None:
        split = splits[name]
        month = utc.date_of(split.cut)
        model_examples = examples.withColumnsRenamed(
            {col.replace("history", name): col for col in FEATURES}
        )
        try:
            model = fit(model_examples.filter(split.is_training))
        except EmptyTrainingSetError as exc:
            log.warning("No fraud model for %s: %s", month, exc)
            return None
        ModelStore(spark, target, name).save(model)
        month_end = utc.start_of_day(utc.month_start(month, 1))
        in_month = split.is_held_out & (F.col("ingestion_timestamp") < month_end)
        return with_probability(model, model_examples.filter(in_month)).select(
            "transaction_sk",
            F.lit(month).alias("model_month"),
            "fraud_label",
            "probability",
        )

    monthly_predictions = run_concurrently(
        spark, *[partial(train_and_score, name) for name in splits]
    )
    scores_table = Table(spark, target, "monthly_scores", _MONTHLY_SCORES_SCHEMA)
    scores_table.replace(
        union_all(
            [
                scores_table.empty(),
                *(df for df in monthly_predictions if df is not None),
            ]
        )
    )

    metrics = classifier_metrics(
        scores_table.read(),
        "fraud_label",
        "probability",
        DECISION_THRESHOLD,
        keys=["model_month"],
    )
    quality_table = Table(spark, target, "monthly_model_quality")
    model_status = {
        "model_month": cutoffs,
        "has_model": [df is not None for df in monthly_predictions],
    }
    all_months = spark.createDataFrame(pa.table(model_status))
    alert = ~F.col("has_model") | is_true(F.col("auc") < policy.AUC_TARGET)
    quality_table.replace(
        all_months.join(metrics, "model_month", "left").withColumn("alert", alert)
    )
    for row in quality_table.read().filter("alert AND has_model").collect():
        log.warning(
            "The fraud model of %s has an AUC of only %.3f", row.model_month, row.auc
        )
    return scores_table.read()
