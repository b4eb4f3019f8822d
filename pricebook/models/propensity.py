"""Predict which items are about to go on offer."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricebook.functions.columns import all_not_null
from pricebook.functions.dates import date_literal
from pricebook.schemas import ITEM_KEY
from pricebook.sources.tables import JobTables
from pricebook.workspace import materialize

HORIZON_DAYS = 28
TRAINING_PERIODS = 8
_PERIODS_PER_YEAR = 13

# Further digits are floating-point noise from the nondeterministic order in which gradients are summed.
PROBABILITY_DIGITS = 6

_FEATURE_COLUMNS = (
    "past_starts",
    "last_half_year",
    "a_year_ago",
    "since_last",
    "since_first",
)


def offer_propensity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = date(2026, 5, 1),
) -> DataFrame:
    """Predict each item's probability of a new offer in the four weeks from ``cutoff``, to help time orders.

    ``went_on_offer`` is the observed outcome. The ROC AUC of the predictions is logged and written to
    the ``forecast_quality`` table.
    """
    tables = JobTables(spark, data_dir, output_dir)
    forecast = tables.publish(
        "offer_forecast", forecast_offers(tables.read("offers"), cutoff)
    )
    tables.publish(
        "forecast_quality",
        compute_roc_auc(forecast),
        {"area_under_roc": F.max("area_under_roc")},
    )
    return forecast


def compute_roc_auc(forecast: DataFrame) -> DataFrame:
    """Return one row with the ROC AUC: the probability that a positive ranks above a negative, with ties as half.

    The unpartitioned window processes one row per distinct probability, which rounding caps at about a million.
    """
    is_positive = F.col("went_on_offer")
    negatives_below = (
        F.sum("misses").over(Window.orderBy("probability")) - F.col("misses") / 2
    )
    return (
        forecast.groupBy("probability")
        .agg(
            F.count_if(is_positive).alias("hits"),
            F.count_if(~is_positive).alias("misses"),
        )
        .withColumn("wins", F.col("hits") * negatives_below)
        .agg(*[F.sum(name).alias(name) for name in ("hits", "misses", "wins")])
        .select(
            "hits",
            "misses",
            F.try_divide(F.try_divide("wins", "hits"), "misses").alias(
                "area_under_roc"
            ),
        )
    )


def offer_records(offers: DataFrame, cutoff: date) -> DataFrame:
    """Build each item's offer history features as of the cutoff and each of several ``periods_back`` before it.

    Features use only offers that had started by then. The ``went_on_offer`` label covers the next four weeks.
    """
    age = F.ceil(F.datediff(date_literal(cutoff), "date_from") / HORIZON_DAYS) - F.col(
        "periods_back"
    )
    return (
        offers.filter(all_not_null([*ITEM_KEY, "date_from"]))
        .select(*ITEM_KEY, "date_from")
        .distinct()
        # An item has at most one row per day here, so it is safe to repartition by item before the explode.
        .repartition(*ITEM_KEY)
        .withColumn(
            "periods_back", F.explode(F.sequence(F.lit(0), F.lit(TRAINING_PERIODS)))
        )
        .groupBy(*ITEM_KEY, "periods_back")
        .agg(
            F.bool_or(age == 0).alias("went_on_offer"),
            F.count_if(age > 0).alias("past_starts"),
            F.count_if(age.between(1, _PERIODS_PER_YEAR // 2)).alias("last_half_year"),
            F.bool_or(age == _PERIODS_PER_YEAR).cast("int").alias("a_year_ago"),
            F.min(F.when(age > 0, age)).alias("since_last"),
            F.max(age).alias("since_first"),
        )
        .filter("past_starts > 0")
    )


def forecast_offers(offers: DataFrame, cutoff: date) -> DataFrame:
    """Fit a logistic regression on the periods before the cutoff and score the period after it."""
    records = materialize(offer_records(offers, cutoff), "offer-records")
    # Many items have identical features, so grouping them into weighted examples greatly shrinks the training set.
    examples = materialize(
        records.filter("periods_back > 0")
        .groupBy(*_FEATURE_COLUMNS, "went_on_offer")
        .count(),
        "offer-examples",
    )
    probability = F.round(_fit_probability_model(examples), PROBABILITY_DIGITS).alias(
        "probability"
    )
    return records.filter("periods_back = 0").select(
        "province", "cspcid", "past_starts", "went_on_offer", probability
    )


def _fit_probability_model(examples: DataFrame) -> Column:
    """Return the fitted model as a column expression, or the smoothed base rate if either class is absent."""
    num_examples, num_positives = (
        examples.selectExpr("sum(count)", "sum(if(went_on_offer, count, 0))")
        .fillna(0)
        .first()
    )
    if not 0 < num_positives < num_examples:
        return F.lit((num_positives + 1) / (num_examples + 2))
    features = [
        F.ln("past_starts"),
        F.log1p("last_half_year"),
        F.col("a_year_ago"),
        F.ln("since_last"),
        F.ln("since_first"),
    ]
    label = F.col("went_on_offer").cast("double")
    training = examples.withColumns(
        {"features": array_to_vector(F.array(*features)), "label": label}
    )
    model = LogisticRegression(
        weightCol="count", regParam=1 / num_examples, maxIter=30, tol=1e-4
    ).fit(training)
    log_odds = model.intercept + sum(
        float(weight) * feature for weight, feature in zip(model.coefficients, features)
    )
    return 1 / (1 + F.exp(-log_odds))
