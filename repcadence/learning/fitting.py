"""Fit Spark ML models, evaluate them on holdout data and publish them to the warehouse."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repcadence.functions.numbers import count_sum_or_zero, ratio
from repcadence.operators.ranking import with_preceding_row_count
from repcadence.session import materialized
from repcadence.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ModelDataset:
    """A DataFrame for training or scoring, with the names of its feature and label columns."""

    rows: DataFrame
    features: tuple[str, ...]
    label: str

    @classmethod
    def of(
        cls,
        df: DataFrame,
        passthrough_cols: Sequence[Column | str],
        features: Mapping[str, Column],
        label: str,
    ) -> ModelDataset:
        """Select ``passthrough_cols``, which must include the label, and compute the features."""
        feature_cols = [
            expr.cast("double").alias(name) for name, expr in features.items()
        ]
        return cls(df.select(*passthrough_cols, *feature_cols), tuple(features), label)

    def materialized(self) -> ModelDataset:
        return replace(self, rows=materialized(self.rows))

    def where(self, condition: Column) -> ModelDataset:
        return replace(self, rows=self.rows.where(condition))

    def scored(self, model: PipelineModel) -> DataFrame:
        """Return the passthrough columns and the model's prediction."""
        return model.transform(self.rows).drop("features", *self.features)


def fit(
    estimator: Estimator,
    dataset: ModelDataset,
    fallback: Column,
    weight: Column | None = None,
) -> PipelineModel:
    """Fit an estimator on the whole dataset, adding a ``weight`` column if one is given.

    If the dataset is empty or its label is constant, the estimator cannot be fitted. The returned
    model then always predicts ``fallback``, an aggregate expression evaluated over the dataset.
    """
    label_varies = F.min(dataset.label) < F.max(dataset.label)
    can_fit, fallback_value = dataset.rows.agg(
        label_varies, fallback.cast("double")
    ).first()
    stages = [
        VectorAssembler(inputCols=list(dataset.features), outputCol="features"),
        estimator,
    ]
    if not can_fit:
        prediction_sql = f"double({fallback_value!r}) AS {estimator.getPredictionCol()}"
        stages[-1] = SQLTransformer(
            statement=f"SELECT *, {prediction_sql} FROM __THIS__"
        )
    train_df = (
        dataset.rows if weight is None else dataset.rows.withColumn("weight", weight)
    )
    return Pipeline(stages=stages).fit(train_df)


def evaluate_classifier(
    scored_df: DataFrame, label: str, probability: str
) -> DataFrame:
    """Return one row with the sample count, observed and predicted rates, and exact ROC AUC.

    AUC is the fraction of positive-negative pairs that are ranked correctly, with ties counted
    as 0.5.
    """
    score_counts_df = scored_df.groupBy(probability).agg(
        F.sum(label).alias("positives"),
        F.sum(1 - F.col(label)).alias("negatives"),
        F.sum(probability).alias("expected"),
    )
    score_counts_df = with_preceding_row_count(
        score_counts_df, [], [probability], weight="negatives"
    )
    negatives_below = F.col("rows_ahead") + F.col("negatives") / 2
    sample_count = count_sum_or_zero(F.col("positives") + F.col("negatives"))
    pair_count = F.sum("positives").cast("double") * F.sum("negatives")
    return score_counts_df.select(
        sample_count.alias("cases"),
        ratio(F.sum("positives"), sample_count).alias("observed_rate"),
        ratio(F.sum("expected"), sample_count).alias("predicted_rate"),
        ratio(F.sum(F.col("positives") * negatives_below), pair_count).alias("roc_auc"),
    )


def publish_model(
    warehouse: Warehouse, name: str, model: PipelineModel, report_df: DataFrame
) -> None:
    """Save a model as the current version and store ``report_df`` as the result ``model.<name>``."""
    model_path = f"model/{name}/fitted/{uuid.uuid4().hex}"
    model.save(f"{warehouse.root}/{model_path}")
    warehouse.save_result("model", name, report_df, {"fitted": model_path})
    log.info("published the %s model in %s", name, warehouse.root)


def load_model(warehouse: Warehouse, name: str) -> PipelineModel:
    """Load the current version of the named model for scoring new data."""
    metadata = warehouse.stored_table("model", name).marks()
    return PipelineModel.load(f"{warehouse.root}/{metadata['fitted']}")


def train_classifier(
    warehouse: Warehouse,
    name: str,
    dataset: ModelDataset,
    training: Column,
    held_out: Column,
    probability: str,
) -> DataFrame:
    """Fit a logistic regression, publish it with its metrics, and return the scored holdout set.

    Uses iteratively reweighted least squares (IRLS), which needs only a few passes over the data.
    """
    dataset = dataset.materialized()
    estimator = GeneralizedLinearRegression(
        family="binomial",
        labelCol=dataset.label,
        predictionCol=probability,
        regParam=1e-4,
        tol=1e-3,
    )
    smoothed_rate = (count_sum_or_zero(dataset.label) + 1) / (F.count("*") + 2)
    model = fit(estimator, dataset.where(training), fallback=smoothed_rate)
    scored_df = dataset.where(held_out).scored(model)
    publish_model(
        warehouse,
        name,
        model,
        evaluate_classifier(scored_df, dataset.label, probability),
    )
    return scored_df
