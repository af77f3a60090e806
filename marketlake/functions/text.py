"""Text normalisation rules for codes, city names, zip prefixes and comments."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Accented letters folded by the city rule, and their plain replacements
# (variants of a, e, i, o, u, then c cedilla); other characters are kept.
ACCENTED = "áàâãäéèêëíìîïóòôõöúùûüç"
PLAIN = "aaaaaeeeeiiiiooooouuuuc"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_city(c) -> Column:
    """Trim, lower-case, then fold accented vowels and c cedilla."""
    return F.translate(F.lower(F.trim(_col(c))), ACCENTED, PLAIN)


def normalize_code(c, case: str = "lower") -> Column:
    """Trim a status, type or state code and fold its case ('lower' or 'upper')."""
    trimmed = F.trim(_col(c))
    return F.upper(trimmed) if case == "upper" else F.lower(trimmed)


def code_label(c) -> Column:
    """A code made readable: underscores become spaces."""
    return F.regexp_replace(_col(c), "_", " ")


def pad_key(c, width: int = 5) -> Column:
    """Restore leading zeros of a numeric code; longer values are cut to ``width``."""
    return F.lpad(F.trim(_col(c)), width, "0")


def clean_text(c, one_line: bool = False) -> Column:
    """Trim text and turn blanks into NULL; ``one_line`` joins CR/LF runs with a space."""
    col = _col(c)
    if one_line:
        col = F.regexp_replace(col, "[\\r\\n]+", " ")
    col = F.trim(col)
    return F.when(col == "", F.lit(None).cast("string")).otherwise(col)


def register_sql_functions(spark: SparkSession) -> None:
    """Make the city rule callable by name from SQL, also inside aggregates.

    The function is a SQL expression, so Catalyst inlines it and it stays in
    generated code (no Python round trip).
    """
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION normalize_city(s STRING) RETURNS STRING "
        f"RETURN translate(lower(trim(s)), '{ACCENTED}', '{PLAIN}')"
    )
