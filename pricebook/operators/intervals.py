"""Date range joins and as-of joins.

Both operate on distinct (key, day) pairs, so the work per key in any task is bounded by the number of
calendar days, regardless of how many rows the key has.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricebook.functions.columns import all_not_null
from pricebook.operators.joins import lookup_join

SHORT_RANGE_DAYS = 100

# Sizes in days of the tiles (range join bins). The last is a sentinel for a single tile spanning all dates.
_MONTH, _ERA, _ALWAYS = 32, 32 * 32, 0


def covered_days(
    df: DataFrame, ranges: DataFrame, keys: Sequence[str], day: str, rank: Column
) -> DataFrame:
    """Build a lookup table of every (key, ``day``) in ``df`` that falls within a range with the same key.

    ``ranges`` run from ``date_from`` to ``date_to`` inclusive. Each pair has ``best``, the maximum ``rank``
    among the matching ranges, and ``cover_count``, the number of matches. The result may also contain
    pairs that are not in ``df``.

    Joining on the key alone would compare every day of a hot key with every one of its ranges. Price
    rows fall on the few dates that price lists are issued for, so each range is simply exploded over those.
    With more than ``SHORT_RANGE_DAYS`` distinct days, ranges and days are binned into tiles and joined by tile.
    """
    ranges = (
        ranges.filter(all_not_null(keys))
        .filter("date_from <= date_to")
        .withColumn("rank", rank)
        .selectExpr(
            *keys,
            "rank",
            "unix_date(date_from) AS first",
            "unix_date(date_to) + 1 AS past",
        )
    )
    query_points = df.select(*keys, F.unix_date(day).alias("asked")).filter(
        "asked IS NOT NULL"
    )
    days = [
        row.asked
        for row in query_points.select("asked").distinct().take(SHORT_RANGE_DAYS + 1)
    ]
    if len(days) <= SHORT_RANGE_DAYS:
        pairs = ranges.select(
            "*",
            F.lit(1).alias("ranges"),
            F.explode(F.lit(days).cast("array<int>")).alias("asked"),
        )
    else:
        pairs = _join_on_tiles(
            query_points.filter(all_not_null(keys)).distinct(), ranges, keys
        )
    return (
        pairs.filter("first <= asked AND asked < past")
        .groupBy(*keys, F.date_from_unix_date("asked").alias(day))
        .agg(F.max("rank").alias("best"), F.sum("ranges").alias("cover_count"))
    )


def _tile_start(day: Column, tile_days: Column | int) -> Column:
    return day - F.pmod(day, tile_days)


def _join_on_tiles(
    query_points: DataFrame, ranges: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each query point to the subranges that share its key and one of its tiles.

    Dates are binned into 'months' of 32 days and 'eras' of 32 months. Any range splits into at most five
    subranges: leading days within a month, leading months within an era, whole eras, trailing months and
    trailing days. Identical subranges are aggregated, leaving at most 528 per key in a month or an era.
    """
    range_start = F.col("first")
    range_end = F.col("past")
    months_start = -_tile_start(-range_start, _MONTH)
    eras_start = -_tile_start(-range_start, _ERA)
    months_end = _tile_start(range_end, _MONTH)
    eras_end = _tile_start(range_end, _ERA)
    subrange_structs = [
        F.struct(
            F.lit(tile_days).alias("tile_days"), start.alias("first"), end.alias("past")
        )
        for tile_days, start, end in (
            (_MONTH, range_start, F.least(months_start, range_end)),
            (_ERA, months_start, F.least(eras_start, months_end)),
            (_ALWAYS, eras_start, eras_end),
            (_ERA, F.greatest(eras_end, eras_start), months_end),
            (_MONTH, F.greatest(months_end, months_start), range_end),
        )
    ]

    def get_tile(day: str) -> Column:
        return F.when(F.col("tile_days") == _ALWAYS, 0).otherwise(
            _tile_start(F.col(day), F.col("tile_days"))
        )

    subranges = (
        ranges.select(*keys, "rank", F.inline(F.array(*subrange_structs)))
        .filter("first < past")
        .groupBy(*keys, "tile_days", "first", "past")
        .agg(F.max("rank").alias("rank"), F.count("*").alias("ranges"))
        .withColumn("tile", get_tile("first"))
    )
    probes = query_points.withColumn(
        "tile_days", F.explode(F.lit([_MONTH, _ERA, _ALWAYS]))
    )
    return probes.withColumn("tile", get_tile("asked")).join(
        subranges, [*keys, "tile_days", "tile"]
    )


class AsOfLookup(NamedTuple):
    """Specification of one ``as_of_join`` output column. Created by ``look_back`` or ``look_ahead``."""

    daily: Column
    extreme: Callable[[str], Column]
    direction: Callable[[Column], Column]
    days: int


def look_back(daily_agg: Column, days: int = 0) -> AsOfLookup:
    """Define a lookup for the maximum of ``daily_agg`` over all dates at least ``days`` before the row's date.

    To get the latest value, make ``daily_agg`` a struct whose first field is the date.
    """
    return AsOfLookup(daily_agg, F.max, F.asc, days)


def look_ahead(daily_agg: Column, days: int = 0) -> AsOfLookup:
    """Define a lookup for the minimum of ``daily_agg`` over all dates at least ``days`` after the row's date."""
    return AsOfLookup(daily_agg, F.min, F.desc, days)


def as_of_join(
    df: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    day: str,
    fact_day: str,
    *,
    selective: bool = False,
    **lookups: AsOfLookup,
) -> DataFrame:
    """Add one column per lookup to ``df``, computed from the ``facts`` with the same key.

    Facts and query points are unioned and aggregated to one row per key and day, and a running window
    propagates the values across days. Each row matches at most one result. Set ``selective`` when ``df``
    may contain only a subset of the keys, so that it is worth filtering out the other facts early.
    """
    query_points = df.select(
        *keys, F.col(day).alias("_day"), F.lit(True).alias("_asked")
    )
    timeline = (
        facts.withColumn("_day", F.col(fact_day))
        .unionByName(query_points, allowMissingColumns=True)
        .filter(all_not_null([*keys, "_day"]))
        .groupBy(*keys, "_day")
        .agg(
            F.max("_asked").alias("_asked"),
            *[spec.daily.alias(name) for name, spec in lookups.items()],
        )
    )
    if selective:
        # With few keys, Spark pushes this semi join down to the scan. Otherwise it shares the window's shuffle.
        timeline = timeline.join(df.select(*keys).distinct(), list(keys), "left_semi")

    def apply_window(name: str, spec: AsOfLookup) -> Column:
        window = Window.partitionBy(*keys).orderBy(spec.direction(F.unix_date("_day")))
        return spec.extreme(name).over(
            window.rangeBetween(Window.unboundedPreceding, -spec.days)
        )

    results = timeline.withColumns(
        {name: apply_window(name, spec) for name, spec in lookups.items()}
    ).filter("_asked")
    return lookup_join(
        df, results.select(*keys, F.col("_day").alias(day), *lookups), [*keys, day]
    )
