"""Predict a product's group and category from its other attributes."""

import math
from functools import partial, reduce

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString, StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.models.cross_fitting import (
    count_examples,
    predict_out_of_fold,
    with_hashed_terms,
)
from pricebook.sources.tables import JobTables
from pricebook.workspace import materialize

TERM_BUCKETS = 2**14
SMOOTHING = 0.02
# The model is fitted and applied in partitions of about this many hierarchy labels (roughly 32 MB each).
HIERARCHIES_PER_PARTITION = 256


def predict_hierarchy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict group and category for every catalog row, to impute missing values and flag likely errors.

    The model is naive Bayes over the description tokens, supplier, size, sweetness, alcohol content and
    case size. Its accuracy on held-out rows is logged with the stored predictions.
    """
    tables = JobTables(spark, data_dir, output_dir)
    metrics = {
        "held_out_rows": F.count_if("labelled"),
        "group_accuracy": F.avg(F.col("group_agrees").cast("int")),
        "hierarchy_accuracy": F.avg(F.col("hierarchy_agrees").cast("int")),
    }
    published = tables.publish(
        "hierarchy_predictions",
        hierarchy_predictions(tables.read("price_catalog")),
        metrics,
    )
    return published.drop("group_agrees", "hierarchy_agrees")


def hierarchy_predictions(catalog: DataFrame) -> DataFrame:
    """Return each row's out-of-fold prediction, its ``confidence``, and whether it matches the existing hierarchy."""
    attributes = {
        name: F.col(name) for name in ("supplier", "size_id", "sweetness", "multiple")
    }
    featurized = with_hashed_terms(
        catalog, {**attributes, "strength": F.floor("alcohol")}, TERM_BUCKETS
    )
    # Combine group and category into one label, encoded as JSON because either may contain arbitrary text.
    label_json = F.to_json(F.array("product_group", F.coalesce("category", F.lit(""))))
    hierarchy = F.when(F.col("product_group") != "", label_json).alias("hierarchy")
    rows = materialize(
        featurized.select("catalog_id", "terms", "product_group", hierarchy),
        "labelled-rows",
    )
    is_labelled = F.isnotnull("hierarchy")
    if count_examples(rows, is_labelled):
        num_partitions = math.ceil(
            rows.agg(F.count_distinct("hierarchy")).first()[0]
            / HIERARCHIES_PER_PARTITION
        )
        predictions = predict_out_of_fold(
            partial(_fit_and_predict, parts=num_partitions), rows, is_labelled
        )
    else:
        predictions = rows.selectExpr(
            "*",
            "CAST(NULL AS STRING) AS predicted",
            "CAST(NULL AS DOUBLE) AS confidence",
        )
    levels = F.from_json("predicted", "array<string>")
    return predictions.withColumns(
        {"labelled": is_labelled, "levels": levels}
    ).selectExpr(
        "catalog_id",
        "labelled",
        "levels[0] AS predicted_group",
        "levels[1] AS predicted_category",
        "confidence",
        "nullif(product_group, '') = levels[0] AS group_agrees",
        "hierarchy = predicted AS hierarchy_agrees",
    )


def _fit_and_predict(examples: DataFrame, rows: DataFrame, parts: int) -> DataFrame:
    """Fit and predict per label partition, then merge. This is exact, as naive Bayes scores classes independently."""
    partition_id = F.pmod(F.hash("hierarchy"), parts)
    predictions = filter(
        None,
        (
            _predict_partition(examples.filter(partition_id == i), rows)
            for i in range(parts)
        ),
    )
    merged = reduce(
        lambda acc, df: materialize(_merge_predictions(acc, df), "predictions"),
        predictions,
    )
    return merged.withColumn("confidence", F.exp(F.col("score") - F.col("total")))


def _predict_partition(examples: DataFrame, rows: DataFrame) -> DataFrame | None:
    """Return each row's ``predicted`` hierarchy, its log ``score``, and the log-sum-exp of all scores, ``total``."""
    label_counts = dict(examples.groupBy("hierarchy").count().collect())
    if not label_counts:
        return None
    label_indexer = StringIndexerModel.from_labels(
        sorted(label_counts), "hierarchy", "label"
    )
    model = NaiveBayes(featuresCol="terms", smoothing=SMOOTHING).fit(
        label_indexer.transform(examples)
    )
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted", labels=sorted(label_counts)
    )
    # Priors are normalised within this partition. Rescale them to counts so scores are comparable across partitions.
    log_scale = math.log(sum(label_counts.values()) + SMOOTHING * len(label_counts))
    score, probability = (
        F.array_max(vector_to_array(F.col(name)))
        for name in ("rawPrediction", "probability")
    )
    return label_decoder.transform(model.transform(rows)).select(
        *rows.drop("terms").columns,
        "predicted",
        (score + log_scale).alias("score"),
        (score + log_scale - F.log(probability)).alias("total"),
    )


def _merge_predictions(left: DataFrame, right: DataFrame) -> DataFrame:
    right_predictions = right.selectExpr(
        "catalog_id", "struct(predicted, score, total) AS rival"
    )
    return left.join(right_predictions, "catalog_id").selectExpr(
        *left.columns[:-3],
        "if(rival.score > score, rival.predicted, predicted) AS predicted",
        "greatest(score, rival.score) AS score",
        "greatest(total, rival.total) + log1p(exp(-abs(total - rival.total))) AS total",
    )
