"""A logistic regression that tells how likely a payment is to fail.

It draws no random numbers, so the same payments give the same scores.
"""

import json
import logging
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrail.functions.times import timestamp_literal
from tallyrail.reports.monitoring import with_metadata_fields
from tallyrail.schemas import PAYMENT_COLUMNS
from tallyrail.session import cached
from tallyrail.sources.files import Location, publish_atomically
from tallyrail.sources.inputs import literal_rows
from tallyrail.sources.workspace import materialize

logger = logging.getLogger(__name__)

_CATEGORICAL_FEATURES = (
    "payment_type",
    "currency",
    "channel",
    "region",
    "lacks_time",
    "lacks_retries",
)
_NUMERIC_FEATURES = ("log_amount", "log_processing_time", "retries")
_SCORE_DECIMALS = 6


def get_settled_payments(payments: DataFrame) -> DataFrame:
    """The transactions with a single distinct row that completed or ``failed``."""
    row = F.struct(*PAYMENT_COLUMNS[1:])
    return (
        payments.groupBy("transaction_id")
        .agg(F.min(row).alias("least"), F.max(row).alias("greatest"))
        .filter("least = greatest AND least.status IN ('COMPLETED', 'FAILED')")
        .selectExpr("transaction_id", "least.*", "least.status = 'FAILED' AS failed")
    )


def with_features(payments: DataFrame) -> DataFrame:
    """Add the model's inputs. None of them reveals the outcome, and none is ever null."""

    def clipped(name: str, greatest: float) -> Column:
        return F.least(F.greatest(name, F.lit(0.0)), F.lit(greatest))

    return with_metadata_fields(payments).withColumns(
        {
            "channel": F.coalesce("channel", F.lit("")),
            "region": F.coalesce("region", F.lit("")),
            "lacks_time": F.isnull("processing_time"),
            "lacks_retries": F.isnull("retry_count"),
            "log_amount": F.log1p(clipped("amount", 1e12)),
            "log_processing_time": F.log1p(clipped("processing_time", 3600.0)),
            "retries": clipped("retry_count", 20.0),
        }
    )


def train(examples: DataFrame) -> PipelineModel:
    """Fit the model to rows with features and ``failed``.

    Hashing keeps the model's size fixed however many categories turn up, and needs no pass of
    its own over the data. One failure and one success without features serve as a prior, so
    there is a sensible model even if the history lacks one of the two.
    """
    hasher = FeatureHasher(
        inputCols=[*_CATEGORICAL_FEATURES, *_NUMERIC_FEATURES],
        outputCol="features",
        numFeatures=2**14,
    )
    regression = LogisticRegression(
        family="binomial", regParam=1e-3, maxIter=30, tol=1e-4
    )
    labelled = examples.withColumn("label", F.col("failed").cast("double"))
    prior = literal_rows(examples.sparkSession, [(0.0,), (1.0,)], "label: double")
    training = labelled.unionByName(prior, allowMissingColumns=True)
    return Pipeline(stages=[hasher, regression]).fit(training)


def score(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Add a ``failure_probability`` strictly between 0 and 1 to rows with features."""
    least = 10.0**-_SCORE_DECIMALS
    probability = F.round(vector_to_array(F.col("probability"))[1], _SCORE_DECIMALS)
    inside = F.least(F.greatest(probability, F.lit(least)), F.lit(1 - least))
    return model.transform(examples).select(
        *examples.columns, inside.alias("failure_probability")
    )


def evaluate_predictions(scored: DataFrame) -> dict[str, float | None]:
    """How well scores separate failures from successes, and how near their mean is to the truth."""
    counted = scored.groupBy(
        F.col("failed").cast("double").alias("label"),
        F.col("failure_probability").alias("score"),
    ).count()
    with cached(counted):
        figures = counted.selectExpr(
            "coalesce(sum(count), 0) AS payments",
            "sum(label * count) / sum(count) AS failure_rate",
            "sum(score * count) / sum(count) AS mean_probability",
        ).first()
        has_both_outcomes = 0 < (figures.failure_rate or 0) < 1
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="score", weightCol="count"
        )
        area = evaluator.evaluate(counted) if has_both_outcomes else None
    return {**figures.asDict(), "area_under_roc": area}


def train_and_score(payments: DataFrame, cutoff: datetime, folder: str) -> DataFrame:
    """Learn from the payments before ``cutoff`` and score the later ones.

    The folder gets the ``model`` and its ``quality.json`` on the scored payments.
    """
    output = Location(payments.sparkSession, folder)
    examples = materialize(
        with_features(get_settled_payments(payments)).select(
            "transaction_id",
            "payment_ts",
            "failed",
            *_CATEGORICAL_FEATURES,
            *_NUMERIC_FEATURES
        )
    )
    is_past = F.col("payment_ts") < timestamp_literal(cutoff)
    publish_atomically(
        output, "model", lambda draft: train(examples.filter(is_past)).save(draft.path)
    )
    # A fresh model refers to its training run and that run's session, which tasks can't be sent.
    scored = score(
        PipelineModel.load((output / "model").path), examples.filter(~is_past)
    )
    figures = evaluate_predictions(scored)
    if not (output / "quality.json").exists():
        (output / "quality.json").create_text(json.dumps(figures))
    logger.info("quality of the failure model: %s", figures)
    return scored.select("transaction_id", "failed", "failure_probability")
