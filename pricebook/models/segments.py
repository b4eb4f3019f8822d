"""Cluster the catalog into market segments."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.sources.tables import JobTables

FEATURES = ("log_price_per_ml", "log_size", "strength")


def product_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, segments: int = 8
) -> DataFrame:
    """Segment the catalog rows that have complete features, using k-means on unit price, size and alcohol content.

    Each segment's row count and centroid are written to the ``segment_centres`` table.
    """
    tables = JobTables(spark, data_dir, output_dir)
    assignments = tables.publish(
        "product_segments", assign_segments(tables.read("price_catalog"), segments)
    )
    tables.publish("segment_centres", describe_segments(assignments))
    return assignments.select("catalog_id", "segment")


def assign_segments(catalog: DataFrame, num_segments: int) -> DataFrame:
    """Return ``catalog_id``, the features, their standardised values (``point``) and ``segment`` for each valid row."""
    features = catalog.filter(
        "wholesale > 0 AND size_id > 0 AND alcohol IS NOT NULL"
    ).select(
        "catalog_id",
        F.ln(F.col("wholesale").cast("double") / F.col("size_id")).alias(
            "log_price_per_ml"
        ),
        F.ln("size_id").alias("log_size"),
        F.col("alcohol").cast("double").alias("strength"),
    )
    stats = features.select(
        *[F.struct(F.avg(name), F.stddev_pop(name)).alias(name) for name in FEATURES]
    ).first()
    scaled = [
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in stats.asDict().items()
    ]
    points = features.withColumn("point", F.array(*scaled))
    if not any(stddev for _, stddev in stats):
        return points.withColumn("segment", F.lit(0))
    points = points.withColumn("features", array_to_vector(F.col("point")))
    model = KMeans(
        k=num_segments, maxIter=100, tol=0.02, seed=1, predictionCol="segment"
    ).fit(points)
    return model.transform(points).drop("features")


def describe_segments(assignments: DataFrame) -> DataFrame:
    """Return each segment's ``row_count`` and its centroid, in both business and standardised units."""
    return assignments.groupBy("segment").agg(
        F.count("*").alias("row_count"),
        (1000 * F.exp(F.avg("log_price_per_ml"))).alias("price_per_litre"),
        F.exp(F.avg("log_size")).alias("size_ml"),
        F.avg("strength").alias("alcohol"),
        F.array(*[F.avg(F.get("point", axis)) for axis in range(len(FEATURES))]).alias(
            "centre"
        ),
    )
