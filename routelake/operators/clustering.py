"""Trip clustering with Spark ML k-means.

A trip is a point in six dimensions: origin and destination in degrees, and
its minute of day on a circle (so 23:59 sits next to 00:00) scaled so that
one hour counts about as much as ``degrees_per_hour`` degrees.
"""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, functions as F

FEATURES = ["_f_olon", "_f_olat", "_f_dlon", "_f_dlat", "_f_tx", "_f_ty"]


def with_trip_features(df: DataFrame, origin: str, destination: str, minute: str,
                       degrees_per_hour: float = 0.25) -> DataFrame:
    """Add the six feature columns; rows lacking a point or time get NULL features."""
    radius = degrees_per_hour * 24 / (2 * math.pi)
    angle = F.col(minute) * F.lit(2 * math.pi / 1440)
    return (df.withColumn("_f_olon", F.col(origin)["lon"]).withColumn("_f_olat", F.col(origin)["lat"])
            .withColumn("_f_dlon", F.col(destination)["lon"]).withColumn("_f_dlat", F.col(destination)["lat"])
            .withColumn("_f_tx", F.cos(angle) * radius).withColumn("_f_ty", F.sin(angle) * radius))


def fit_trip_clusters(features: DataFrame, k: int, seed: int = 7, max_iter: int = 30) -> KMeansModel:
    """Fit k-means (k-means|| init) on rows with complete features."""
    complete = features.dropna(subset=FEATURES)
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="_f_vec").transform(complete)
    return KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="_f_vec",
                  predictionCol="cluster").fit(vectors)


def assign_clusters(features: DataFrame, model: KMeansModel, unassigned: int = -1) -> DataFrame:
    """Every row with its nearest cluster; rows lacking features get ``unassigned``."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="_f_vec", handleInvalid="keep")
    scored = model.transform(assembler.transform(features))
    complete = F.lit(True)
    for c in FEATURES:
        complete = complete & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return (scored.withColumn("cluster", F.when(complete, F.col("cluster")).otherwise(F.lit(unassigned)))
            .drop("_f_vec", *FEATURES))
