"""Cluster outside-sales reps into segments by quoting behaviour."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repcadence.functions.numbers import money_sum_or_zero, ratio
from repcadence.learning.fitting import publish_model
from repcadence.session import cached, materialized, run_concurrently
from repcadence.settings import Settings
from repcadence.sources.tables import SourceTables
from repcadence.sources.warehouse import Warehouse

SEGMENT_FEATURES = ("quote_count", "accepted_share", "average_quote", "margin_rate")


def build_segment_features(
    sources: SourceTables, settings: Settings = Settings()
) -> DataFrame:
    """Compute ``SEGMENT_FEATURES`` for outside reps with a positive quoted total in the calendar."""
    total_quoted = money_sum_or_zero("quote_amount")
    quote_count = F.count("*")
    columns = (
        "rep_id",
        "issued_date",
        "accepted_date",
        "quote_amount",
        "quote_direct_margin",
    )
    return (
        sources.quotes(*columns)
        .where(settings.calendar.holds("issued_date"))
        .groupBy("rep_id")
        .agg(
            quote_count.alias("quote_count"),
            ratio(F.count("accepted_date"), quote_count).alias("accepted_share"),
            ratio(total_quoted, quote_count).alias("average_quote"),
            ratio(money_sum_or_zero("quote_direct_margin"), total_quoted).alias(
                "margin_rate"
            ),
        )
        .where(F.col("average_quote") > 0)
        .join(sources.outside_reps(), "rep_id", "left_semi")
    )


def fit_segments(
    features_df: DataFrame,
    warehouse: Warehouse,
    num_segments: int = 4,
    num_runs: int = 3,
) -> DataFrame:
    """Assign a ``segment`` to each rep using k-means on the standardised features.

    K-means can converge to a poor local optimum, so the best of ``num_runs`` runs is kept. The
    published model includes the scaler; its report gives each segment's size and unscaled centroid.
    """
    features_df = materialized(features_df)
    if features_df.isEmpty():
        return features_df.withColumn("segment", F.lit(0))
    scaler_model = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(SEGMENT_FEATURES), outputCol="habits"),
            StandardScaler(inputCol="habits", outputCol="features", withMean=True),
        ]
    ).fit(features_df)
    estimators = [
        KMeans(k=num_segments, predictionCol="segment", seed=seed, maxIter=50, tol=0.01)
        for seed in range(num_runs)
    ]
    with cached(scaler_model.transform(features_df).select("features")) as scaled_df:
        kmeans_models = run_concurrently(
            features_df.sparkSession, lambda kmeans: kmeans.fit(scaled_df), estimators
        )
    best_model = min(kmeans_models, key=lambda kmeans: kmeans.summary.trainingCost)

    model = PipelineModel([*scaler_model.stages, best_model])
    segmented_df = model.transform(features_df).select(*features_df.columns, "segment")
    centroids_df = segmented_df.groupBy("segment").agg(
        F.count("*").alias("rep_count"),
        *(F.avg(name).alias(name) for name in SEGMENT_FEATURES)
    )
    publish_model(warehouse, "rep_segments", model, centroids_df)
    return segmented_df
