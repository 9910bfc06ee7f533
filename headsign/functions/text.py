"""Colour formatting and name normalisation."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    lower,
    pandas_udf,
    regexp_replace,
    trim,
)

# Colour storage format: the prefix, and the placeholder used when the feed has no colour.
COLOR_PREFIX = "#"
MISSING_COLOR = "None"


def prefix_color(color: Column | str, null_text: str | None = MISSING_COLOR) -> Column:
    """Prepend "#" to a colour, even if already prefixed. ``null_text=None`` preserves nulls."""
    return concat(lit(COLOR_PREFIX), coalesce(color, lit(null_text)))


def normalize_name(name: Column | str) -> Column:
    """Normalise a name's Unicode form, case and spacing, preserving accents."""

    # Spark has no Unicode normalisation. The UDF is nested so it is pickled by value for executors.
    @pandas_udf("string")
    def normalize_nfc(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC")

    return regexp_replace(trim(lower(normalize_nfc(name))), " +", " ")
