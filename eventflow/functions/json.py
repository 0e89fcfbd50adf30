"""Column expressions for schemaless JSON messages.

Everything here is a built-in Spark expression (variant functions, regex,
casts), so it runs inside whole-stage code generation with no Python worker.

Strictness: a body counts only when it is exactly one JSON object with
double-quoted names, no name twice, nothing but JSON white space (space,
tab, line feed, carriage return) around it and no byte-order mark.
``try_parse_json`` enforces the grammar and rejects duplicate names, but
it stops after the first value and ignores trailing text. Parsing the body
inside an array followed by a sentinel element closes that gap: trailing
text either breaks the array or displaces the sentinel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sentinel element appended after the body when checking for trailing text.
# JSON text of the element and the string it decodes to.
_SENTINEL_JSON = '"\\u0000end of message\\u0000"'
_SENTINEL_VALUE = "\u0000end of message\u0000"

NUMERIC_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def wrapped_parse(text: Column) -> Column:
    """The body parsed inside an array followed by the sentinel element."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit("," + _SENTINEL_JSON + "]")))


def object_from_wrapped(text: Column, wrapped: Column) -> Column:
    """The body as a VARIANT when the wrapped parse shows one strict JSON object, else null."""
    is_object = text.rlike(r"^[ \t\n\r]*\{")
    clean_end = (F.try_variant_get(wrapped, "$[1]", "string") == F.lit(_SENTINEL_VALUE)) & F.try_variant_get(
        wrapped, "$[2]", "variant"
    ).isNull()
    return F.when(is_object & clean_end, F.try_variant_get(wrapped, "$[0]", "variant"))


def strict_object(text: Column) -> Column:
    """The body as a VARIANT when it is one strict JSON object, else null.

    As a single expression this names the parse three times; on large
    inputs prefer :func:`with_strict_object`, which parses once.
    """
    return object_from_wrapped(text, wrapped_parse(text))


def with_strict_object(df: DataFrame, text: str = "text", out: str = "doc") -> DataFrame:
    """Add ``out``, the strict JSON object of column ``text``, parsing each body exactly once.

    The parse lands in its own projection; Catalyst keeps an expensive
    expression that is referenced several times in a separate projection
    instead of copying it into each reference.
    """
    wrapped = f"_{out}_wrapped"
    return df.withColumn(wrapped, wrapped_parse(F.col(text))).withColumn(
        out, object_from_wrapped(F.col(text), F.col(wrapped))
    ).drop(wrapped)


def member(doc: Column, name: str) -> Column:
    """One top-level member as a VARIANT: SQL null when absent, a variant null for JSON null."""
    return F.try_variant_get(doc, f'$["{name}"]', "variant")


def json_type(value: Column) -> Column:
    """JSON type name of a variant value: object, array, string, number, boolean or null."""
    t = F.schema_of_variant(value)
    return (
        F.when(value.isNull(), F.lit(None))
        .when(t.startswith("OBJECT"), "object")
        .when(t.startswith("ARRAY"), "array")
        .when(t == "STRING", "string")
        .when(t == "BOOLEAN", "boolean")
        .when(t == "VOID", "null")
        .otherwise("number")
    )


def _is_number(t: Column) -> Column:
    return t.isin(*NUMERIC_TYPES) | t.startswith("DECIMAL")


def lenient_int(value: Column, missing_is_zero: bool = True, t: Column | None = None) -> Column:
    """Lenient integer of a member (a VARIANT), null when the value is not acceptable.

    A JSON integer as is; a fraction truncated toward zero; true 1, false 0;
    a string that is an optional sign and digits once commas are removed.
    Absent, null and "" give 0, or null when ``missing_is_zero`` is false.
    Objects, arrays, other text and out-of-range numbers give null. ``t`` is
    the member's ``schema_of_variant`` when already computed.
    """
    t = F.schema_of_variant(value) if t is None else t
    s = F.try_variant_get(value, "$", "string")
    digits = F.regexp_replace(s, ",", "")
    missing = value.isNull() | (t == "VOID") | ((t == "STRING") & (s == ""))
    from_string = F.when(digits.rlike(r"^[+-]?[0-9]+\z"), digits.try_cast("bigint"))
    from_scalar = F.when(_is_number(t) | (t == "BOOLEAN"), F.try_variant_get(value, "$", "bigint"))
    return (
        F.when(missing, F.lit(0 if missing_is_zero else None).cast("bigint"))
        .when(t == "STRING", from_string)
        .otherwise(from_scalar)
    )


def key_text(value: Column, t: Column | None = None) -> Column:
    """A key member: a string as is, a number as its JSON text, anything else null."""
    t = F.schema_of_variant(value) if t is None else t
    return F.when(t == "STRING", F.try_variant_get(value, "$", "string")).when(_is_number(t), F.to_json(value))


def key_text_ok(value: Column, null_allowed: bool, t: Column | None = None) -> Column:
    """Whether a key member is acceptable (string or number, or absent/null when allowed)."""
    t = F.schema_of_variant(value) if t is None else t
    ok = (t == "STRING") | _is_number(t)
    if null_allowed:
        ok = ok | value.isNull() | (t == "VOID")
    return F.coalesce(ok, F.lit(False))


def string_or_null(value: Column, t: Column | None = None) -> Column:
    """The member when it is a JSON string, else null."""
    t = F.schema_of_variant(value) if t is None else t
    return F.when(t == "STRING", F.try_variant_get(value, "$", "string"))


def with_member(doc: Column, name: str, value: Column) -> Column:
    """The object with member ``name`` set to ``value`` (added when absent), other members unchanged."""
    as_map = doc.cast("map<string,variant>")
    kept = F.map_filter(as_map, lambda k, v: k != F.lit(name))
    return F.to_variant_object(F.map_concat(kept, F.create_map(F.lit(name), value.cast("variant"))))


# A JSON string token, consumed possessively so that long strings never recurse.
_STRING = r'"(?:[^"\\]++|\\.)*+"'
# Pass 1: a null member preceded by a comma, with that comma. Whole string
# tokens are matched (and put back) so that text inside strings is skipped.
_NULL_AFTER_COMMA = "(," + _STRING + ":null(?=[,}]))|(" + _STRING + ")"
# Pass 2: a null member that opens its object, with the comma after it.
_NULL_FIRST = "(\\{)" + _STRING + ":null(?:,|(?=\\}))|(" + _STRING + ")"


def drop_null_members(doc: Column) -> Column:
    """Compact JSON of a variant with null-valued object members removed at every depth.

    Nulls inside arrays stay. Works on the compact text the variant writer
    produces. After the first pass only the opening member of an object can
    still be null, and the second pass removes it.
    """
    once = F.regexp_replace(F.to_json(doc), _NULL_AFTER_COMMA, "$2")
    return F.regexp_replace(once, _NULL_FIRST, "$1$2")
