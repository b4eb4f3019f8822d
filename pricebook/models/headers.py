"""Predict which column of a rejected sheet matches a missing header, using accepted sheets as training data."""

from functools import partial, reduce

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.layouts import LAYOUTS, SheetLayout
from pricebook.operators.joins import lookup_join
from pricebook.operators.sheets import judge_sheets
from pricebook.sources.tables import read_table
from pricebook.workspace import materialize, run_concurrently

# Maximum number of hashed features per column, regardless of its row count.
FEATURE_BUCKETS = 4096
MAX_CODE_LENGTH = 4
MIN_CONFIDENCE = 0.5


def suggest_header_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per sheet and missing header, with the column most likely to contain its values.

    ``col_no``, its ``heading``, the ``heading_row`` containing that heading, and the ``confidence`` are null if
    no column matches. A column is suggested for at most one header, and never if it is already mapped.
    """
    sheet_rows = read_table(spark, data_dir, "sheet_rows")
    suggestions = run_concurrently(
        spark, *[partial(suggest_columns, sheet_rows, layout) for layout in LAYOUTS]
    )
    return reduce(DataFrame.union, suggestions)


def describe_columns(sheet_rows: DataFrame, layout: SheetLayout) -> DataFrame:
    """Return one row per sheet and column, with its heading and its features in ``clues``.

    The features are the words of the heading, the cell format patterns ('9999-99-99', 'a - a') and any
    short cell values. The heading is the cell in row 1, unless the headers appear below a title.
    """
    cell, content = F.col("cell"), F.col("content")
    is_header = cell.isin(layout.headers)
    shape = F.translate(
        F.regexp_replace(F.trim(content), r"[\p{L}\p{M}]+", "a"), "012345678", "9" * 9
    )
    heading = F.min(F.when(content.isNull(), F.struct(~is_header, "row_no", cell)))

    def collect_hashed_features(prefix: str, value: Column) -> Column:
        buckets = F.collect_set(
            F.when(value.isNotNull(), F.pmod(F.hash(value), FEATURE_BUCKETS))
        )
        return F.transform(
            buckets, lambda bucket: F.concat(F.lit(f"{prefix} "), bucket.cast("string"))
        )

    features = F.concat(
        F.regexp_extract_all(
            F.lower(F.coalesce(heading["cell"], F.lit(""))), F.lit(r"\p{L}+"), 0
        ),
        collect_hashed_features("shape", F.col("shape")),
        collect_hashed_features(
            "code", F.when(F.length(content) <= MAX_CODE_LENGTH, content)
        ),
    )
    return (
        sheet_rows.filter(F.col("kind") == layout.kind)
        .select("file_path", "row_no", F.posexplode("cells").alias("offset", "cell"))
        .filter(cell.isNotNull())
        .withColumn("content", F.when((F.col("row_no") > 1) & ~is_header, cell))
        .withColumn("shape", shape)
        .groupBy("file_path", (F.col("offset") + 1).alias("col_no"))
        .agg(
            heading["cell"].alias("heading"),
            heading["row_no"].alias("heading_row"),
            features.alias("clues"),
        )
    )


def suggest_columns(sheet_rows: DataFrame, layout: SheetLayout) -> DataFrame:
    """Compute ``suggest_header_mapping`` for one sheet layout, using naive Bayes over each column's features."""
    sheets = judge_sheets(sheet_rows, layout).select(
        "file_path", "positions", "has_headers"
    )
    columns = lookup_join(describe_columns(sheet_rows, layout), sheets, ["file_path"])
    suggestion = F.struct("col_no", "heading", "heading_row", "confidence")
    # A column's class probabilities sum to 1, so it exceeds the threshold for at most one header.
    best_matches = (
        _score_unbound_columns(columns, layout)
        .select("*", F.posexplode("chances").alias("place", "confidence"))
        .filter(F.col("confidence") > MIN_CONFIDENCE)
        .groupBy("file_path", "place")
        .agg(F.max_by(suggestion, F.struct("confidence", "col_no")).alias("best"))
    )
    return (
        sheets.select("file_path", F.posexplode("positions").alias("place", "found"))
        .filter("found IS NULL")
        .join(best_matches, ["file_path", "place"], "left")
        .withColumns(
            {
                "kind": F.lit(layout.kind),
                "header": F.get(F.lit(layout.headers), "place"),
            }
        )
        .select("file_path", "kind", "header", "best.*")
    )


def _score_unbound_columns(columns: DataFrame, layout: SheetLayout) -> DataFrame:
    """Return the unmapped columns of rejected sheets, with each header's predicted probability in ``chances``."""
    # Class n is the layout's n-th header. The class after the last header means 'no match'.
    no_match_label = len(layout.headers)
    label = F.coalesce(
        F.nullifzero(F.array_position("positions", F.col("col_no"))) - 1,
        F.lit(no_match_label),
    )
    hashing_tf = HashingTF(
        inputCol="clues", outputCol="features", numFeatures=FEATURE_BUCKETS, binary=True
    )
    columns = hashing_tf.transform(
        materialize(
            columns.withColumn("label", label).drop("positions"), "sheet-columns"
        )
    )
    is_unmapped = F.col("label") == no_match_label
    # Exclude the unmapped copy of a duplicate header, which would train the model to label that header 'no match'.
    is_duplicate_header = is_unmapped & F.coalesce("heading", F.lit("")).isin(
        layout.headers
    )
    train_df = columns.filter("has_headers").filter(~is_duplicate_header)
    unmapped_df = columns.filter("NOT has_headers").filter(is_unmapped)
    if train_df.isEmpty():
        return unmapped_df.withColumn("chances", F.lit(None).cast("array<double>"))
    predictions = NaiveBayes(smoothing=0.001).fit(train_df).transform(unmapped_df)
    return predictions.withColumn("chances", vector_to_array(F.col("probability")))
