"""Deterministic text hash keys.

A key over one field is the MD5 of that field's text. A key over several fields
is the MD5 of the fields' texts joined by '-', with a NULL field replaced by a
fixed marker so that NULL and the empty string hash differently.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from vitrine.functions.times import utc_text

# text that stands in for a NULL field inside a multi-field key
NULL_KEY_TEXT = "_dbt_utils_surrogate_key_null_"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def timestamp_text(ts: str | Column) -> Column:
    """A UTC timestamp as key text: ``YYYY-MM-DD HH:MM:SS[.fraction]+00``.

    The fraction has no trailing zeros and is left out when zero; the text is
    the UTC wall clock whatever the session time zone.
    """
    return F.concat(utc_text(_col(ts)), F.lit("+00"))


def surrogate_key(*cols: str | Column) -> Column:
    """MD5 hex key over one or more columns (already converted to text)."""
    if len(cols) == 1:
        return F.md5(_col(cols[0]).cast("string"))
    parts = [F.coalesce(_col(c).cast("string"), F.lit(NULL_KEY_TEXT)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))
