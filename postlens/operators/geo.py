"""Hot-spot summary of post coordinates: a fixed number of weighted centres.

Clustering runs on the distinct coordinate pairs weighted by their post
counts (the exact heat-map points), which are far fewer than posts because
many authors share a geocoded place; Spark ML's distributed k-means does
the rest.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.operators.reports import geo_heatmap


def geo_hotspot_clusters(posts: DataFrame, k: int = 12, seed: int = 7) -> DataFrame:
    """(cluster, center_lat, center_lng, n_points, n_posts): k-means centres of
    the posts' coordinates, each point weighted by its posts."""
    points = geo_heatmap(posts)
    n_points = points.count()
    if n_points == 0:
        return posts.sparkSession.createDataFrame(
            [], "cluster int, center_lat double, center_lng double, n_points bigint, n_posts bigint")
    vec = VectorAssembler(inputCols=["lat", "lng"], outputCol="features").transform(
        points.withColumn("weight", F.col("n_posts").cast("double")))
    model = KMeans(k=min(k, n_points), seed=seed, weightCol="weight", maxIter=50).fit(vec)
    assigned = model.transform(vec).groupBy(F.col("prediction").cast("int").alias("cluster")).agg(
        F.count(F.lit(1)).alias("n_points"), F.sum("n_posts").alias("n_posts"),
        (F.sum(F.col("lat") * F.col("n_posts")) / F.sum("n_posts")).alias("center_lat"),
        (F.sum(F.col("lng") * F.col("n_posts")) / F.sum("n_posts")).alias("center_lng"))
    return assigned.select("cluster", "center_lat", "center_lng", "n_points", "n_posts").orderBy("cluster")
