"""Parsing of landed JSON documents.

Search responses are parsed into a VARIANT once, which tells a missing key, a
JSON null, an object and an array apart exactly. Profile payloads are parsed by
a single ``from_json`` into an all-text struct: every field keeps the text it
was written with, and the typed columns are cast from that text afterwards, so
``"12"`` and ``12`` read the same while ``12.5`` or ``"1.2k"`` are caught.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.functions.casts import lenient_boolean, strict_int


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- search payloads

def parse_document(doc: str | Column) -> Column:
    """Parse JSON text into a VARIANT (NULL text gives NULL)."""
    return F.parse_json(_col(doc))


def json_type(value: Column) -> Column:
    """JSON type name of a VARIANT value: null, object, array, string, number, boolean.

    SQL NULL (a missing key) gives NULL.
    """
    schema = F.schema_of_variant(value)
    return (F.when(value.isNull(), F.lit(None).cast("string"))
            .when(schema == "VOID", "null")
            .when(schema.startswith("OBJECT"), "object")
            .when(schema.startswith("ARRAY"), "array")
            .when(schema == "STRING", "string")
            .when(schema == "BOOLEAN", "boolean")
            .otherwise("number"))


def variant_field(value: Column, key: str) -> Column:
    """The value at a top-level key as a VARIANT (NULL when missing or not an object)."""
    return F.variant_get(value, f"$.{key}", "variant")


def variant_array(value: Column) -> Column:
    """``array<variant>`` when the value is a JSON array, else NULL."""
    return F.try_variant_get(value, "$", "array<variant>")


def variant_text(value: Column, key: str) -> Column:
    """The value at ``key`` as text: strings unquoted, numbers as numeric text,
    objects and arrays as JSON; NULL when missing or JSON null."""
    return F.try_variant_get(value, f"$.{key}", "string")


def variant_is_string(value: Column, key: str) -> Column:
    """Whether the value at ``key`` is a JSON string."""
    return F.coalesce(F.schema_of_variant(variant_field(value, key)) == "STRING", F.lit(False))


def variant_count(value: Column, key: str) -> Column:
    """The value at ``key`` as a 32-bit integer: a plain JSON integer, or a string of an
    optional sign and digits. Anything else, such as ``12.0``, gives NULL."""
    kind = F.schema_of_variant(variant_field(value, key))
    return F.when(kind.isin("BIGINT", "STRING"), strict_int(variant_text(value, key)))


# ---------------------------------------------------------------- profile payloads

# payload key -> (column name, type) of the typed scrape history, in column order
PROFILE_FIELDS: list[tuple[str, str, str]] = [
    ("id", "account_id", "string"),
    ("url", "url", "string"),
    ("fbid", "fbid", "string"),
    ("private", "is_private", "boolean"),
    ("fullName", "full_name", "string"),
    ("inputUrl", "input_url", "string"),
    ("username", "username", "string"),
    ("verified", "is_verified", "boolean"),
    ("biography", "biography", "string"),
    ("hasChannel", "has_channel", "boolean"),
    ("postsCount", "posts_count", "int"),
    ("externalUrl", "external_url", "string"),
    ("followsCount", "follows_count", "int"),
    ("profilePicUrl", "profile_pic_url", "string"),
    ("followersCount", "followers_count", "int"),
    ("igtvVideoCount", "igtv_video_count", "int"),
    ("joinedRecently", "joined_recently", "boolean"),
    ("profilePicUrlHD", "profile_pic_url_hd", "string"),
    ("isBusinessAccount", "is_business_account", "boolean"),
    ("externalUrlShimmed", "external_url_shimmed", "string"),
    ("highlightReelCount", "highlight_reel_count", "int"),
    ("businessCategoryName", "business_category_name", "string"),
]

PROFILE_TEXT_SCHEMA = T.StructType(
    [T.StructField(key, T.StringType(), True) for key, _, _ in PROFILE_FIELDS])


# field that holds the text of a document that is not a JSON object
MALFORMED = "_malformed"
_CHECKED_SCHEMA = T.StructType(PROFILE_TEXT_SCHEMA.fields + [T.StructField(MALFORMED, T.StringType(), True)])


def parse_profile_payload(doc: str | Column, check: bool = False) -> Column:
    """All 22 payload keys as text in one parse; missing or null keys give NULL.

    With ``check``, a further field holds the document if it is no JSON object."""
    if check:
        return F.from_json(_col(doc), _CHECKED_SCHEMA, {"columnNameOfCorruptRecord": MALFORMED})
    return F.from_json(_col(doc), PROFILE_TEXT_SCHEMA)


def typed_profile_columns(parsed: Column, int_cast=strict_int) -> list[Column]:
    """Typed history columns from :func:`parse_profile_payload` (cast failures give NULL)."""
    out = []
    for key, name, kind in PROFILE_FIELDS:
        text = parsed.getField(key)
        if kind == "boolean":
            out.append(lenient_boolean(text).alias(name))
        elif kind == "int":
            out.append(int_cast(text).alias(name))
        else:
            out.append(text.alias(name))
    return out


def profile_cast_failures(parsed: Column, int_cast=strict_int) -> Column:
    """Array of ``struct(json_key, value)`` for each typed key whose text fails its cast.

    ``parsed`` is a checked parse. A document that is no JSON object gives one
    element with a NULL key and the whole document as its value."""
    malformed = parsed.getField(MALFORMED)
    checks = [F.when(malformed.isNotNull(), F.struct(F.lit(None).cast("string").alias("json_key"),
                                                     malformed.alias("value")))]
    for key, _, kind in PROFILE_FIELDS:
        if kind == "string":
            continue
        text = parsed.getField(key)
        typed = lenient_boolean(text) if kind == "boolean" else int_cast(text)
        checks.append(F.when(text.isNotNull() & typed.isNull(),
                             F.struct(F.lit(key).alias("json_key"), text.alias("value"))))
    return F.filter(F.array(*checks), lambda s: s.isNotNull())


def with_parsed(df, parsed: Column, name: str):
    """``df`` plus column ``name`` holding ``parsed``, evaluated once per row.

    The value is produced by a one-element generator. Catalyst would otherwise
    push a later filter below the projection and substitute the parse into
    every reference, parsing each document once per referenced field.
    """
    return df.select("*", F.explode(F.array(parsed)).alias(name))
