"""Out-of-fold predictions: each catalog row is scored by a model that was not trained on it."""

from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricebook.functions.text import word_set
from pricebook.workspace import run_concurrently

FOLDS = 4
# Minimum number of labelled rows needed for training. Below this, predictions are null.
MIN_EXAMPLES = 10


def with_hashed_terms(
    catalog: DataFrame, attributes: Mapping[str, Column], num_features: int
) -> DataFrame:
    """Add the feature vector ``terms``, built from the description's words and the named ``attributes``.

    Feature hashing fixes the model size regardless of the number of words and suppliers. Null attributes are
    skipped: they carry no information about the product and would only bias the model towards majority classes.
    """
    words = word_set(F.regexp_replace("description", r"\p{P}", " "))
    attribute_terms = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in attributes.items()
    ]
    tokenized = catalog.withColumn(
        "words", F.concat(words, F.array_compact(F.array(*attribute_terms)))
    )
    return HashingTF(
        inputCol="words", outputCol="terms", numFeatures=num_features, binary=True
    ).transform(tokenized)


def predict_out_of_fold(
    fit_and_predict: Callable[[DataFrame, DataFrame], DataFrame],
    df: DataFrame,
    is_example: Column,
) -> DataFrame:
    """Call ``fit_and_predict(train_df, fold_df)`` for each fold, training on the examples in the other folds.

    Every example is scored while held out, so the error estimate is free of leakage. Folds are assigned by a hash of
    ``catalog_id``, but the first and last examples go to different folds so that no training set is empty.
    """
    min_id, max_id = (
        df.filter(is_example).agg(F.min("catalog_id"), F.max("catalog_id")).first()
    )
    row_id = F.col("catalog_id")
    df = df.withColumn(
        "fold",
        F.when(row_id == min_id, 0)
        .when(row_id == max_id, 1)
        .otherwise(F.pmod(F.hash(row_id), FOLDS)),
    )
    fold_filters = [F.col("fold") == fold for fold in range(FOLDS)]
    jobs = [
        partial(fit_and_predict, df.filter(is_example & ~in_fold), df.filter(in_fold))
        for in_fold in fold_filters
    ]
    return reduce(DataFrame.union, run_concurrently(df.sparkSession, *jobs))


def count_examples(df: DataFrame, is_example: Column) -> int:
    """Return the number of training examples, or 0 if there are fewer than ``MIN_EXAMPLES``."""
    n_examples = df.filter(is_example).count()
    return n_examples if n_examples >= MIN_EXAMPLES else 0
