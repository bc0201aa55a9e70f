"""Strict parsing and cleaning of text fields."""

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, nullif, pandas_udf, regexp_replace, when

ASCII_WHITE_SPACE = " \t\n\v\f\r"

# Spark's casts also accept "0.5f", "0x1p3" and "nan", so validate the format before casting.
INTEGER_PATTERN = r"\A\s*+[+-]?[0-9]++\s*+\z"
DECIMAL_PATTERN = (
    r"\A\s*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*+\z"
)


def strip(text: Column | str) -> Column:
    """Strip ASCII whitespace from both ends; ``trim`` would leave tabs and carriage returns."""
    return btrim(text, lit(ASCII_WHITE_SPACE))


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer with optional sign and surrounding whitespace; null if invalid."""
    return when(text.rlike(INTEGER_PATTERN), text).try_cast("bigint")


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal with optional exponent and surrounding whitespace; null if invalid."""
    number = when(text.rlike(DECIMAL_PATTERN), text).try_cast("double")
    # Large exponents overflow to infinity. Unlike a range check, nullif does not reparse the text.
    return nullif(nullif(number, lit(math.inf)), lit(-math.inf))


def clean_name(name: Column | str) -> Column:
    """Normalize a name: trim and collapse whitespace, apply Unicode NFC and lowercase it."""

    @pandas_udf("string")
    def normalize_and_lower(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC").str.lower()

    return normalize_and_lower(regexp_replace(strip(name), r"\s+", " "))
