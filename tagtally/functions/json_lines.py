"""Strict JSON checks and field decoding for raw post lines.

Spark's lenient JSON readers accept single quotes and ignore anything after
the first value, so a line is parsed twice inside wrappers that turn such
leftovers into syntax errors:

* ``[`` value ``]`` must parse to an array of exactly one element, and
* ``{"v":`` value ``}`` must parse too (this catches a stray ``]``).

The element of the first wrapper is then the decoded line as a VARIANT.
Keys are tested on that variant, so a JSON ``null`` value still counts as
present while a missing key does not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rejection reasons, in the order they are tested.
NOT_JSON = "not_json"
NOT_OBJECT = "not_object"
MISSING_KEYS = "missing_keys"

# Top-level keys that make an object a post message.
REQUIRED_KEYS = ("text", "created_at")


def _as_array(value: Column) -> Column:
    return F.try_parse_json(F.concat(F.lit("["), value, F.lit("]")))


def _member_ok(value: Column) -> Column:
    """The second wrapper only matters when the line holds a ']' (cheap test first)."""
    as_member = F.try_parse_json(F.concat(F.lit('{"v":'), value, F.lit("}")))
    return F.when(F.coalesce(value.contains("]"), F.lit(False)), as_member.isNotNull()).otherwise(F.lit(True))


def _single(as_array: Column, member_ok: Column) -> Column:
    single = as_array.isNotNull() & member_ok & F.variant_get(as_array, "$[1]", "variant").isNull()
    return F.when(single, F.variant_get(as_array, "$[0]", "variant"))


def strict_json(value: Column) -> Column:
    """VARIANT of ``value`` when it is exactly one strict JSON value, else NULL.

    A plain expression: fine for one use; for a column that several
    predicates read, use ``with_doc`` so the line is parsed only once.
    """
    return _single(_as_array(value), _member_ok(value))


def with_doc(df: DataFrame, value: str = "value", name: str = "doc") -> DataFrame:
    """Adds ``name``: the strictly parsed ``value`` as a VARIANT (NULL when invalid).

    The parse is the costly step, and Catalyst would copy it into every
    filter that reads the column (predicates are pushed through projections
    by substitution).  Producing it from a one-row ``inline`` (a Generate)
    makes it an attribute that filters cannot be pushed below, so each line
    is parsed once.

    A repeated key is legal JSON; as in most parsers its last value counts.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parts = F.struct(_as_array(F.col(value)).alias("_arr"), _member_ok(F.col(value)).alias("_member_ok"))
    parsed = df.select("*", F.inline(F.array(parts)))
    return (parsed.withColumn(name, _single(F.col("_arr"), F.col("_member_ok")))
            .drop("_arr", "_member_ok"))


def has_key(doc: Column, key: str) -> Column:
    """True when the VARIANT object ``doc`` has top-level ``key`` (any value)."""
    return F.variant_get(doc, f"$.{key}", "variant").isNotNull()


def is_post(doc: Column) -> Column:
    """A post message is an object holding every key in REQUIRED_KEYS."""
    cond = doc.isNotNull()
    for key in REQUIRED_KEYS:
        cond = cond & has_key(doc, key)
    return F.coalesce(cond, F.lit(False))


def rejection_reason(doc: Column) -> Column:
    """Why a line is not a post message; NULL for a valid line."""
    return (F.when(doc.isNull(), F.lit(NOT_JSON))
            .when(~F.schema_of_variant(doc).startswith("OBJECT"), F.lit(NOT_OBJECT))
            .when(~is_post(doc), F.lit(MISSING_KEYS)))


def _typed(doc: Column, path: str, variant_type: str, sql_type: str) -> Column:
    node = F.variant_get(doc, path, "variant")
    return F.when(F.schema_of_variant(node) == variant_type, F.variant_get(doc, path, sql_type))


def json_string(doc: Column, path: str) -> Column:
    """The decoded string at ``path``; NULL when missing, null or not a string."""
    return _typed(doc, path, "STRING", "string")


def json_long(doc: Column, path: str) -> Column:
    """The integer at ``path`` when it is a JSON integer within 64 bits, else NULL."""
    return _typed(doc, path, "BIGINT", "bigint")


def post_fields(doc: Column) -> list[Column]:
    """Typed top-level fields of a post message, as parse_posts returns them."""
    return [
        json_long(doc, "$.id").alias("post_id"),
        json_string(doc, "$.created_at").alias("created_at"),
        json_string(doc, "$.text").alias("text"),
        json_string(doc, "$.lang").alias("lang"),
        json_string(doc, "$.source").alias("source"),
        json_long(doc, "$.user.id").alias("user_id"),
        json_string(doc, "$.user.handle").alias("handle"),
        json_string(doc, "$.quoted.text").alias("quoted_text"),
    ]


def encode_text_and_created_at(doc: Column) -> Column:
    """Two-field JSON message of the decoded top-level text and created_at.

    The values are carried as VARIANTs, so any JSON type survives and a JSON
    null is written as null rather than dropped.
    """
    return F.to_json(F.struct(F.variant_get(doc, "$.text", "variant").alias("text"),
                              F.variant_get(doc, "$.created_at", "variant").alias("created_at")))
