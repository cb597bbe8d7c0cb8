"""Model selection for classifiers trained on investigator labels."""

import math
from datetime import date
from functools import partial

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from remitlake import clock
from remitlake.functions import utc
from remitlake.functions.measures import is_true, coalesce_zero
from remitlake.operators.joins import union_all
from remitlake.operators.statistics import classifier_metrics
from remitlake.plans.model.logistic import DECISION_THRESHOLD
from remitlake.plans.model.store import ModelStore, require_examples, with_probability
from remitlake.session import stage_as_parquet, run_concurrently
from remitlake.sources import star
from remitlake.sources.tables import Table, resolve_target_folder

LABEL = "confirmed_fraud"


def _features() -> dict[str, Column]:
    """Return the non-null feature expressions, keyed by name."""
    score = F.when(F.abs("fraud_score") < math.inf, F.col("fraud_score"))
    return {
        "live_score": coalesce_zero(score),
        "unscored": score.isNull(),
        "log_amount": F.log1p(F.abs("amount_eur")),
        "hour_of_day": utc.hour("ingestion_timestamp"),
        "weekend": utc.is_weekend(utc.day("ingestion_timestamp")),
        "domestic": is_true(F.col("origin_country") == F.col("destination_country")),
        "flagged_at_source": is_true(F.col("fraud_flag")),
        "verified": is_true(F.col("kyc_verified")),
    }


def build_candidate_pipelines(feature_cols: list[str]) -> dict[str, Pipeline]:
    """Build the candidate pipelines. The first is a baseline that only recalibrates the live score."""

    def build_pipeline(input_cols: list[str], classifier) -> Pipeline:
        assembler = VectorAssembler(inputCols=input_cols, outputCol="features")
        return Pipeline(stages=[assembler, classifier.setLabelCol(LABEL)])

    make_logistic = partial(LogisticRegression, family="binomial", regParam=0.01)
    random_forest = RandomForestClassifier(
        numTrees=30,
        maxDepth=4,
        minInstancesPerNode=10,
        featureSubsetStrategy="0.7",
        seed=1,
    )
    return {
        "calibrated_score": build_pipeline(["live_score"], make_logistic()),
        "logistic_regression": build_pipeline(feature_cols, make_logistic()),
        "random_forest": build_pipeline(feature_cols, random_forest),
    }


def fraud_model_selection(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    today: date | None = None,
    validation_share: float = 0.25,
) -> DataFrame:
    """Save the candidate with the best validation AUC as ``verdict_model`` and score the current month.

    The current month's labels are held out from both training and model selection. Earlier transfers
    are split by a hash of ``transaction_id``, so replayed duplicates stay in the same split.
    ``model_candidates`` records each candidate's validation metrics.
    """
    today = today or clock.today(spark)
    target = resolve_target_folder(spark, target)
    features = _features()
    timestamp = F.col("ingestion_timestamp")
    split_name = (
        F.when(timestamp >= utc.start_of_day(utc.month_start(today)), "held_out")
        .when(
            F.xxhash64("transaction_id") / 2.0**64 + 0.5 < validation_share,
            "validation",
        )
        .otherwise("training")
    )
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
    examples = stage_as_parquet(
        star.judged_facts(spark, source)
        .filter(timestamp.isNotNull())
        .select(
            "transaction_sk",
            F.col(LABEL).alias(LABEL, metadata=label_metadata),
            split_name.alias("role"),
            *[expr.alias(name) for name, expr in features.items()],
        )
    )
    train_df, validation_df, holdout_df = (
        examples.filter(F.col("role") == name)
        for name in ("training", "validation", "held_out")
    )

    require_examples(train_df)
    pipelines = build_candidate_pipelines(list(features))
    fitted = run_concurrently(
        spark, *[partial(pipeline.fit, train_df) for pipeline in pipelines.values()]
    )
    models = dict(zip(pipelines, fitted))

    def predict(model_name: str, df: DataFrame) -> DataFrame:
        return with_probability(models[model_name], df).select(
            "transaction_sk",
            LABEL,
            "probability",
            F.lit(model_name).alias("model_name"),
        )

    predictions = union_all(predict(name, validation_df) for name in models)
    metrics_table = Table(spark, target, "model_candidates")
    metrics_table.replace(
        classifier_metrics(
            predictions, LABEL, "probability", DECISION_THRESHOLD, ["model_name"]
        )
    )
    auc_by_model = {row.model_name: row.auc for row in metrics_table.read().collect()}
    best_model_name = max(models, key=lambda name: auc_by_model.get(name) or 0.0)
    ModelStore(spark, target, "verdict_model").save(models[best_model_name])
    return predict(best_model_name, holdout_df)
