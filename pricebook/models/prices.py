"""Estimate wholesale prices from product attributes."""

from functools import partial

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.models.cross_fitting import (
    count_examples,
    predict_out_of_fold,
    with_hashed_terms,
)
from pricebook.sources.tables import JobTables
from pricebook.workspace import materialize

# Small enough for the normal equation solver, which needs only one pass over the training data.
TERM_BUCKETS = 512
BOTTLE_ML = 750


def estimate_wholesale(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate every catalog row's price, to impute missing prices and identify over- and underpriced rows.

    This is a hedonic pricing model: ridge regression of the log price on the log size, the description
    tokens and the other attributes. Its error on held-out rows is logged with the stored estimates.
    """
    tables = JobTables(spark, data_dir, output_dir)
    metrics = {
        "held_out_rows": F.count_if(F.col("wholesale") > 0),
        "median_log_error": F.percentile_approx(
            F.abs(F.ln("estimate") - F.ln("wholesale")), 0.5
        ),
    }
    return tables.publish(
        "price_estimates", price_estimates(tables.read("price_catalog")), metrics
    )


def price_estimates(catalog: DataFrame) -> DataFrame:
    """Return ``catalog_id``, ``wholesale`` and the out-of-fold ``estimate`` for each row."""
    attributes = {
        **{
            name: F.col(name)
            for name in ("product_group", "supplier", "size_id", "multiple")
        },
        "category": F.concat("product_group", F.lit(" - "), "category"),
        "strength": F.floor(F.col("alcohol") / 4),
    }
    featurized = with_hashed_terms(catalog, attributes, TERM_BUCKETS).withColumns(
        {
            "log_bottles": F.zeroifnull(F.ln(F.col("size_id") / BOTTLE_ML)),
            "label": F.ln("wholesale"),
        }
    )
    assembled = VectorAssembler(
        inputCols=["terms", "log_bottles"], outputCol="features"
    ).transform(featurized)
    rows = materialize(
        assembled.select("catalog_id", "wholesale", "features", "label"),
        "price-examples",
    )
    is_priced = F.col("wholesale") > 0
    num_examples = count_examples(rows, is_priced)
    if not num_examples:
        return rows.select(
            "catalog_id", "wholesale", F.lit(None).cast("double").alias("estimate")
        )
    predictions = predict_out_of_fold(
        partial(_fit_and_predict, penalty=1 / num_examples), rows, is_priced
    )
    return predictions.select(
        "catalog_id", "wholesale", F.exp("prediction").alias("estimate")
    )


def _fit_and_predict(examples: DataFrame, rows: DataFrame, penalty: float) -> DataFrame:
    ridge = LinearRegression(solver="normal", regParam=penalty, standardization=False)
    return ridge.fit(examples).transform(rows)
