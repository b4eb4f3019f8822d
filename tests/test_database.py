"""Tests for relational database tables, using an in-process embedded Derby database."""

from datetime import date

import pytest

from pricebook import Database
from pricebook.cli import main
from pricebook.schemas import INPUT_TABLES
from pricebook.sources.database import URL_SETTING
from tests.support.tables import collect_row_counts

GENERATED = "id INT GENERATED ALWAYS AS IDENTITY, "


def create_external_table(spark, table_name, template_table, id_definition, *rows):
    """Create an application table with unquoted identifiers and VARCHAR text, and insert (columns, values) rows."""
    sql_types = {"string": "VARCHAR(40)"}
    sql_names = {"product_group": '"group"'}
    columns = [
        (field.name, field.dataType.simpleString())
        for field in INPUT_TABLES[template_table][1:]
    ]
    column_ddl = ", ".join(
        f"{sql_names.get(column, column)} {sql_types.get(dtype, dtype)}"
        for column, dtype in columns
    )
    with Database.of_session(spark).transaction(spark) as statement:
        statement.execute(f"CREATE TABLE {table_name} ({id_definition}{column_ddl})")
        for insert_columns, values in rows:
            statement.execute(
                f"INSERT INTO {table_name} ({insert_columns}) VALUES {values}"
            )
    return spark.read.jdbc(Database.of_session(spark).url, table_name)


def test_stamp_in_database_updates_only_changed_discounts(spark, settings, capsys):
    catalog_values = ", ".join(
        f"('SK', '{item}', '2026-06-01', 1)"
        for item in ("new", "new ", "same", "unknown")
    )
    catalog_df = create_external_table(
        spark,
        "shop",
        "price_catalog",
        GENERATED,
        ("province, cspcid, price_date, lto", catalog_values),
    )
    discounts = {"new": 2, "same": 1, "unknown": "NULL"}
    offer_values = ", ".join(
        f"('SK', '{item}', '2026-06-01', '2026-06-01', {discount})"
        for item, discount in discounts.items()
    )
    create_external_table(
        spark,
        "shop_offers",
        "offers",
        "",
        ("province, cspcid, date_from, date_to, price_diff", offer_values),
    )
    with Database.of_session(spark).transaction(spark) as statement:
        statement.execute("CREATE TABLE touched (id INT)")
        statement.execute(
            "CREATE TRIGGER spy AFTER UPDATE ON shop REFERENCING NEW AS n FOR EACH ROW INSERT INTO touched VALUES n.id"
        )
    settings({URL_SETTING: Database.of_session(spark).url})
    assert (
        main(["stamp-in-database", "shop", "shop_offers"]) == 0
        and "3 catalog rows" in capsys.readouterr().out
    )
    assert dict(catalog_df.select("id", "lto").collect()) == {1: 2, 2: 1, 3: 1, 4: None}
    assert collect_row_counts(
        spark.read.jdbc(Database.of_session(spark).url, "touched")
    ) == {(1,): 1, (4,): 1}


def test_database_repr_hides_credentials():
    # The URL and credentials are dummy test values.
    assert "made-up" not in repr(
        Database("jdbc:example://db?password=made-up", {"password": "made-up"})
    )
