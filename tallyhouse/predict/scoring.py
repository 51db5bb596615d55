"""Train, persist, apply and evaluate binary classifiers.

All models use L2-regularized logistic regression. Training is a distributed aggregation, so it
scales with the cluster, and the scores are approximately calibrated probabilities.
"""

import logging
import uuid
from dataclasses import dataclass
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import safe_divide, total
from tallyhouse.functions.times import day_of
from tallyhouse.operators.joins import union_by_name
from tallyhouse.session import checkpoint, resolve_output_dir
from tallyhouse.sources.tables import open_table, publish

log = logging.getLogger(__name__)

NUM_HASHED_FEATURES = 4_096

# Inverse variance of the prior on each standardized coefficient: one standard deviation of a feature
# is expected to move the log-odds by about 0.2. Regularization weakens as the training set grows.
PRIOR_PRECISION = 20.0

# Scores are rounded to this many decimals for ranking, which bounds the size of the ROC curve.
RANKING_DECIMALS = 4


@dataclass(frozen=True)
class PredictionTask:
    """Column configuration for a task. Examples also need ``to_learn`` and ``to_score`` flags.

    String and boolean features are categorical. All features are nullable; numeric nulls count as 0.
    """

    name: str
    subject: tuple[str, ...]
    outcome: str
    probability: str
    features: tuple[str, ...]


@dataclass(frozen=True)
class Backtest:
    """Time-based split: train before ``first_day``, score from then through ``last_day``."""

    first_day: date
    last_day: date

    def scores(self, time_col: str) -> Column:
        return day_of(time_col).between(self.first_day, self.last_day)


def train_and_score(
    examples: DataFrame, task: PredictionTask, output_dir: str | None = None
) -> DataFrame:
    """Train and save a model, score with the reloaded copy, and publish the scores and metrics."""
    spark = examples.sparkSession
    task_dir = f"{resolve_output_dir(spark, output_dir)}/{task.name}"
    columns = (*task.subject, task.outcome, *task.features, "to_learn", "to_score")
    examples = checkpoint(examples.filter("to_learn OR to_score").select(*columns))

    model_name = f"models/{uuid.uuid4().hex}"
    fit(examples.filter("to_learn"), task).save(f"{task_dir}/{model_name}")
    predictions = score(
        PipelineModel.load(f"{task_dir}/{model_name}"),
        examples.filter("to_score"),
        task,
    )
    scores = publish(predictions, task_dir, "scores", model=model_name)
    log.info(
        "%s: %s",
        task.name,
        publish(evaluate_scores(scores, task), task_dir, "quality").first(),
    )
    return scores


def load_model(
    spark: SparkSession, output_dir: str, task: PredictionTask
) -> PipelineModel:
    """Load the model that produced the task's latest published scores."""
    task_dir = f"{output_dir}/{task.name}"
    return PipelineModel.load(
        f"{task_dir}/{open_table(spark, task_dir, 'scores').notes['model']}"
    )


def fit(examples: DataFrame, task: PredictionTask) -> PipelineModel:
    """Fit a feature hashing and logistic regression pipeline.

    Hashing needs no vocabulary, so unseen and null categories contribute nothing to the score.
    """
    # One featureless example per class keeps the fit finite with little or no training data.
    pseudo_examples = examples.sparkSession.range(0, 2, numPartitions=1).toDF("label")
    labelled_df = examples.select(
        *task.features, F.col(task.outcome).cast("long").alias("label")
    )
    train_df = union_by_name([labelled_df, pseudo_examples])
    hasher = FeatureHasher(
        inputCols=list(task.features),
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
    )
    classifier = LogisticRegression(
        regParam=PRIOR_PRECISION / train_df.count(), tol=1e-3
    )
    return Pipeline(stages=[hasher, classifier]).fit(train_df)


def score(model: PipelineModel, examples: DataFrame, task: PredictionTask) -> DataFrame:
    probability = vector_to_array("probability")[1].alias(task.probability)
    return model.transform(examples).select(*task.subject, task.outcome, probability)


def evaluate_scores(scores: DataFrame, task: PredictionTask) -> DataFrame:
    """Return one row of evaluation metrics: ROC AUC, calibration and Brier score."""
    probability = F.col(task.probability)
    outcome = F.col(task.outcome)
    score_bins = scores.groupBy(
        F.round(probability, RANKING_DECIMALS).alias("level")
    ).agg(
        F.count_if(outcome).alias("yes"),
        F.count_if(~outcome).alias("no"),
        F.sum(probability).alias("expected"),
        F.sum((probability - outcome.cast("int")) ** 2).alias("squared_error"),
    )
    negatives_below = F.sum("no").over(Window.orderBy("level")) - F.col("no") / 2
    row_count = total("yes") + total("no")
    pair_count = F.sum("yes").cast("double") * F.sum("no")
    return score_bins.withColumn("pairs_won", F.col("yes") * negatives_below).agg(
        row_count.alias("scored_rows"),
        safe_divide(F.sum("pairs_won"), pair_count).alias("area_under_roc"),
        safe_divide(F.sum("yes"), row_count).alias("outcome_share"),
        safe_divide(F.sum("expected"), row_count).alias("mean_probability"),
        safe_divide(F.sum("squared_error"), row_count).alias("brier_score"),
    )
