"""Company name normalization for matching spelling variants."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common abbreviations in beverage producer names, mapped to their expansions.
ABBREVIATIONS = {
    "&": "and",
    "bev": "beverage",
    "bros": "brothers",
    "brwg": "brewing",
    "brwy": "brewery",
    "dist": "distillery",
    "est": "estate",
    "intl": "international",
    "mfg": "manufacturing",
    "mt": "mount",
    "mtn": "mountain",
    "st": "saint",
    "vyd": "vineyard",
    "vyds": "vineyards",
}

# Legal entity suffixes, which do not help identify the producer.
LEGAL_FORMS = (
    "ag",
    "bv",
    "co",
    "company",
    "corp",
    "corporation",
    "gmbh",
    "inc",
    "incorporated",
    "limited",
    "llc",
    "llp",
    "lp",
    "ltd",
    "ltee",
    "ltée",
    "nv",
    "plc",
    "pty",
    "sa",
    "sarl",
    "spa",
    "srl",
    "ulc",
)


def company_key(name: Column) -> Column:
    """Normalize a company name into a match key.

    Lowercases the name, expands abbreviations, and removes whitespace, punctuation, a leading 'the' and legal
    suffixes. The key's collation ignores accents and Unicode normalization form. A name with no letters or
    digits has the key ``''``.
    """
    abbreviation_map = F.map_from_arrays(
        F.lit(list(ABBREVIATIONS)), F.lit(list(ABBREVIATIONS.values()))
    )
    words = F.regexp_extract_all(
        F.regexp_replace(F.lower(name), "[.'’]", ""), F.lit(r"[\p{L}\p{M}\p{N}]+|&"), 0
    )
    expanded_name = F.array_join(
        F.transform(words, lambda word: F.coalesce(abbreviation_map[word], word)), " "
    )
    legal_suffix_pattern = f"(( and)? ({'|'.join(LEGAL_FORMS)})){{1,4}}$"
    return F.collate(
        F.regexp_replace(expanded_name, f"^the |{legal_suffix_pattern}| ", ""),
        "UNICODE_CI_AI",
    )
