"""Casts from payload text to typed columns, with the accepted spellings.

A failed cast gives NULL here; callers compare with the input text to tell a
failure from a missing value and route failing rows to quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# case-insensitive spellings accepted as boolean true and false
TRUE_WORDS = ["true", "t", "yes", "y", "on", "1"]
FALSE_WORDS = ["false", "f", "no", "n", "off", "0"]


def lenient_boolean(text: Column) -> Column:
    """Boolean from text: the words above, any letter case; anything else is NULL."""
    word = F.lower(text)
    return F.when(word.isin(*TRUE_WORDS), F.lit(True)).when(word.isin(*FALSE_WORDS), F.lit(False))


def strict_int(text: Column) -> Column:
    """32-bit integer from text made of an optional sign and digits; else NULL.

    ``12.0``, ``1.5``, ``1.2k`` and out-of-range values give NULL.
    """
    return F.when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast("int"))


# multipliers of abbreviated counts such as 1.2k or 3M
COUNT_SUFFIXES = {"k": 1_000, "m": 1_000_000}


def relaxed_int(text: Column) -> Column:
    """Integer from text, also accepting integral decimals (``12.0``) and
    abbreviated counts (``1.2k``, ``3M``, rounded to the nearest integer).
    Other fractions and values beyond 32 bits still give NULL."""
    pattern = r"^([+-]?[0-9]+(?:\.[0-9]+)?)([kKmM]?)\z"
    number = F.regexp_extract(text, pattern, 1).try_cast("decimal(38,6)")
    suffix = F.lower(F.regexp_extract(text, pattern, 2))
    scale = F.when(suffix == "k", F.lit(COUNT_SUFFIXES["k"])) \
        .when(suffix == "m", F.lit(COUNT_SUFFIXES["m"])).otherwise(F.lit(1))
    value = number * scale
    whole = F.when(suffix != "", F.round(value)).when(value == F.floor(value), value)
    return F.coalesce(strict_int(text),
                      F.when(text.rlike(pattern), whole.try_cast("int")))
