"""String helpers for splitting product hierarchies and tokenizing descriptions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HIERARCHY_SEPARATOR = " - "

# Spark's trim removes only U+0020 by default. Unicode has no whitespace above U+3000.
_WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(_WHITE_SPACE))


def split_hierarchy(hierarchy: Column) -> dict[str, Column]:
    """``product_group`` and ``category`` of a text such as 'Wine - Red - Dry', for ``withColumns``.

    The text is stripped, split at the first separator, and both sides are stripped. A missing side
    is ``''``, never null.
    """
    levels = F.split(strip(hierarchy), HIERARCHY_SEPARATOR, 2)
    return {
        name: strip(F.coalesce(F.get(levels, level), F.lit("")))
        for level, name in enumerate(("product_group", "category"))
    }


def word_set(text: Column) -> Column:
    """Return the sorted, distinct, lowercase words of the text, splitting on spaces, tabs and line breaks."""
    tokens = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[ \t\r\n]+")
    return F.sort_array(F.array_remove(F.array_distinct(tokens), ""))
