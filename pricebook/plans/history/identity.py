"""Entity resolution for products and suppliers with multiple identifiers or spellings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.functions.barcodes import is_all_digits
from pricebook.functions.companies import company_key
from pricebook.operators.graphs import connected_components, resolve_chains
from pricebook.operators.intervals import as_of_join, look_ahead
from pricebook.operators.joins import lookup_join
from pricebook.sources.tables import read_table
from pricebook.workspace import materialize


def item_barcodes(history: DataFrame) -> DataFrame:
    """Return one row per item and barcode, with its first and last list dates. Placeholder barcodes become null."""
    return (
        history.filter("cspcid IS NOT NULL")
        .groupBy("cspcid", "pid")
        .agg(
            F.min("price_date").alias("first_date"),
            F.max("price_date").alias("last_date"),
        )
        .withColumn("pid", F.when(is_all_digits(F.col("pid")), F.col("pid")))
    )


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group item numbers into product families: the connected components formed by shared barcodes."""
    return group_into_families(read_table(spark, data_dir, "price_history"))


def group_into_families(history: DataFrame) -> DataFrame:
    """Return each item with its family's smallest item number as ``family_id``, item count and barcode count."""
    pairs = materialize(item_barcodes(history).select("cspcid", "pid"), "item-barcodes")
    # Linking each item to its barcode's smallest item number yields the same components as linking all pairs.
    representatives = (
        pairs.filter("pid IS NOT NULL")
        .groupBy("pid")
        .agg(F.min("cspcid").alias("owner"))
    )
    components = connected_components(
        lookup_join(pairs, representatives, ["pid"], "inner").select("cspcid", "owner")
    )
    items = (
        pairs.selectExpr("cspcid", "0 AS barcodes")
        .unionByName(representatives.selectExpr("owner AS cspcid", "1 AS barcodes"))
        .groupBy("cspcid")
        .agg(F.sum("barcodes").alias("barcodes"))
        .join(components.toDF("cspcid", "root"), "cspcid", "left")
        .select("cspcid", F.coalesce("root", "cspcid").alias("family_id"), "barcodes")
    )
    sizes = items.groupBy("family_id").agg(
        F.count("*").alias("item_count"), F.sum("barcodes").alias("barcode_count")
    )
    return lookup_join(items.drop("barcodes"), sizes, ["family_id"])


def item_succession(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map renumbered items to their current number, so that old prices and offers can be carried forward."""
    return trace_renumbering(read_table(spark, data_dir, "price_history"))


def trace_renumbering(history: DataFrame) -> DataFrame:
    """Return each item with its ``successor``, the ``current_cspcid`` ending its chain, and the ``hops`` to reach it.

    The successor is the earliest item that shares a barcode with this one and first appears after its last listing.
    """
    pairs = materialize(item_barcodes(history), "item-barcodes")
    date_ranges = pairs.groupBy("cspcid").agg(
        F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date")
    )
    dated_pairs = lookup_join(
        pairs.filter("pid IS NOT NULL").select("cspcid", "pid"), date_ranges, ["cspcid"]
    )
    first_listings = dated_pairs.select(
        "pid", "first_date", F.struct("first_date", "cspcid").alias("debut")
    )
    next_item = look_ahead(F.min("debut"), days=1)
    successors = (
        as_of_join(
            dated_pairs,
            first_listings,
            ["pid"],
            day="last_date",
            fact_day="first_date",
            follower=next_item,
        )
        .filter("follower IS NOT NULL")
        .groupBy("cspcid")
        .agg(F.min("follower")["cspcid"].alias("successor"))
    )
    return date_ranges.join(
        resolve_chains(successors).withColumnRenamed("node", "cspcid"), "cspcid", "left"
    ).selectExpr(
        "cspcid",
        "next AS successor",
        "coalesce(last, cspcid) AS current_cspcid",
        "coalesce(hops, 0) AS hops",
    )


def resolve_supplier_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every supplier spelling in the history to its canonical name."""
    return choose_supplier_names(read_table(spark, data_dir, "price_history"))


def choose_supplier_names(df: DataFrame) -> DataFrame:
    """Return one row per non-blank ``supplier`` spelling, with its canonical name.

    Spellings are grouped by ``company_key``. ``resolved_name`` is the group's most frequent spelling, with
    ties going to the shortest, and ``spellings`` is the number of variants. A spelling without letters or
    digits forms its own group.
    """
    spellings = materialize(
        df.groupBy("supplier").agg(F.count("*").alias("row_count")), "spellings"
    )
    spellings = spellings.filter(F.col("supplier").rlike(r"(?U)\S"))
    spellings = spellings.withColumn("company", company_key(F.col("supplier")))
    spellings = spellings.withColumn(
        "symbols", F.when(F.col("company") == "", F.col("supplier")).otherwise("")
    )
    sort_key = F.struct(-F.col("row_count"), F.length("supplier"), "supplier")
    canonical_names = spellings.groupBy("company", "symbols").agg(
        F.min_by("supplier", sort_key).alias("resolved_name"),
        F.count("*").alias("spellings"),
    )
    resolved = lookup_join(spellings, canonical_names, ["company", "symbols"])
    return resolved.select("supplier", "resolved_name", "row_count", "spellings")
