"""Validation of GTIN barcodes (EAN-8, UPC-A, EAN-13 and GTIN-14)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

GTIN_LENGTHS = (8, 12, 13, 14)
_MAX_GTIN_LENGTH = max(GTIN_LENGTHS)


def is_all_digits(barcode: Column) -> Column:
    """Return whether the barcode consists of one or more ASCII digits, which rules out placeholders such as 'N/A'."""
    return barcode.rlike(r"\A[0-9]+\z")


def pad_to_gtin14(barcode: Column) -> Column:
    """Left-pad a well-formed barcode with zeros to 14 digits, the canonical form for comparison."""
    return F.lpad(barcode, _MAX_GTIN_LENGTH, "0")


def barcode_status(barcode: Column) -> Column:
    """Classify a barcode as 'malformed', 'bad_check', 'valid' or 'lost_zeros' (valid checksum, nonstandard length)."""
    padded = pad_to_gtin14(barcode)
    digits = [
        F.substring(padded, -position, 1).cast("int")
        for position in range(1, _MAX_GTIN_LENGTH + 1)
    ]
    weighted_sum = sum(digits[0::2]) + 3 * sum(digits[1::2])
    return (
        F.when(
            ~is_all_digits(barcode) | (F.length(barcode) > _MAX_GTIN_LENGTH),
            "malformed",
        )
        .when(weighted_sum % 10 != 0, "bad_check")
        .when(F.length(barcode).isin(*GTIN_LENGTHS), "valid")
        .when(barcode.isNotNull(), "lost_zeros")
    )
