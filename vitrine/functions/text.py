"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_REPLACEMENT_CHAR = "�"


def decode_uri_component(text: Column) -> Column:
    """Percent-decode text as a URI component.

    Each ``%XX`` sequence that forms valid UTF-8 is decoded and '+' stays '+'.
    If any '%' does not start a valid sequence (a bare trailing '%', ``%zz``,
    or bytes that are not UTF-8) the text is returned exactly as written.
    """
    decoded = F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
    # bytes that are not UTF-8 decode to replacement characters that the text did not ask for
    broken = (F.regexp_count(decoded, F.lit(_REPLACEMENT_CHAR))
              > F.regexp_count(text, F.lit(f"{_REPLACEMENT_CHAR}|(?i:%EF%BF%BD)")))
    return F.when(decoded.isNull() | broken | text.rlike("%(?![0-9A-Fa-f]{2})"), text).otherwise(decoded)


def words(text: Column) -> Column:
    """Distinct lower-cased words: maximal runs of non-white-space characters."""
    parts = F.split(F.lower(text), r"(?U)[\s\x1c-\x1f]+", -1)
    return F.array_distinct(F.filter(parts, lambda w: w != ""))
