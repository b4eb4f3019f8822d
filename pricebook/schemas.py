"""Schemas, keys and data types for the tables that the library reads and writes.

An *item* is identified by its item number (``cspcid``). A *product* is an item with a specific barcode (``pid``).
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

AMOUNT = DecimalType(12, 5)
DATE = DateType()
ID = LongType()
INSTANT = TimestampType()
INTEGER = IntegerType()
TEXT = StringType()

# The province code that loaders currently write, and the legacy code still present in older catalog rows.
HOME_PROVINCE = "SK"
LEGACY_PROVINCE = "SASK"

_PRICE = {
    "price_date": DATE,
    "cspcid": TEXT,
    "pid": TEXT,
    "description": TEXT,
    "size_id": INTEGER,
    "deposit": AMOUNT,
    "wholesale": AMOUNT,
    "category": TEXT,
    "product_group": TEXT,
    "supplier": TEXT,
    "sweetness": TEXT,
    "alcohol": AMOUNT,
    "multiple": INTEGER,
}
_OFFER = {
    "province": TEXT,
    "cspcid": TEXT,
    "date_from": DATE,
    "date_to": DATE,
    "new_price": AMOUNT,
    "price_diff": AMOUNT,
}
_LEGACY_OFFER = {
    "cspcid": TEXT,
    "date_from": DATE,
    "date_to": DATE,
    "lto": AMOUNT,
    "wholesale": AMOUNT,
}
_UPDATE = {"batch_id": ID, "row_no": INTEGER, "arrived_at": INSTANT}

PRODUCT_KEY = ("cspcid", "pid")
PRICE_COLUMNS = tuple(_PRICE)
PRICE_VALUES = tuple(name for name in PRICE_COLUMNS if name not in PRODUCT_KEY)
CATALOG_VALUES = (*PRICE_VALUES, "province")

# The item number comes first because Spark sorts much faster when the leading column has high cardinality.
ITEM_KEY = ("cspcid", "province")
OFFER_KEY = (*ITEM_KEY, "date_from", "date_to")
OFFER_VALUES = ("new_price", "price_diff")
OFFER_COLUMNS = tuple(_OFFER)

LEGACY_OFFER_KEY = ("cspcid", "date_from", "date_to")
LEGACY_OFFER_NAMES = {"price_diff": "lto", "new_price": "wholesale"}

UPDATE_ORDER = ("batch_id", "row_no")

# Mapping for columns that are named differently in the relational database.
DATABASE_NAMES = {"product_group": "group"}


def schema_of(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


HISTORY = schema_of(**_PRICE)
CATALOG = schema_of(**_PRICE, province=TEXT, lto=AMOUNT)

INPUT_TABLES = {
    "workbooks": schema_of(
        file_path=TEXT, kind=TEXT, arrived_at=INSTANT, file_bytes=BinaryType()
    ),
    "load_files": schema_of(load_id=ID, run_id=ID, kind=TEXT, file_path=TEXT),
    "sheet_rows": schema_of(
        file_path=TEXT, kind=TEXT, row_no=INTEGER, cells=ArrayType(TEXT)
    ),
    "price_updates": schema_of(**_UPDATE, **_PRICE, province=TEXT),
    "offer_updates": schema_of(**_UPDATE, **_OFFER),
    "price_history": schema_of(history_id=ID, **_PRICE),
    "price_catalog": schema_of(catalog_id=ID, **_PRICE, province=TEXT, lto=AMOUNT),
    "offers": schema_of(offer_id=ID, **_OFFER),
    "legacy_offers": schema_of(legacy_id=ID, **_LEGACY_OFFER),
    "undated_offers": schema_of(cspcid=TEXT, new_price=AMOUNT, price_diff=AMOUNT),
    "lookups": schema_of(
        lookup_id=ID, province=TEXT, cspcid=TEXT, pid=TEXT, date_from=DATE, date_to=DATE
    ),
}

# The history is by far the largest table and is queried by date, so it is partitioned by price list date.
PARTITION_COLUMNS = {"price_history": ("price_date",)}
