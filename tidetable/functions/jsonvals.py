"""Column expressions over JSON message bodies held as Spark variants.

Message bodies are decoded once with ``try_parse_json`` into a ``VARIANT``
and every later rule reads typed facts from it: whether a key is absent or
explicitly ``null``, which JSON type a value has, and whether it is "truthy"
in the sense producers rely on (``null``, ``""``, ``0``, ``false``, ``[]`` and
``{}`` count as missing). Everything here is a built-in expression, so the
whole decode stays inside whole-stage code generation.

Decoding needs ``spark.sql.variant.allowDuplicateKeys=true`` so that a
repeated key keeps its last value, the way common JSON readers do;
:func:`enable_json_semantics` sets it on the session.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

def enable_json_semantics(spark: SparkSession) -> None:
    """Make ``try_parse_json`` keep the last value of a repeated key."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_body(body: Column) -> Column:
    """Binary message body -> variant for :func:`whole_object`.

    Spark's JSON reader stops after the first complete value and would
    overlook text that follows. The body is therefore parsed as the first
    element of an array whose second is the body's hash: the hash is found
    in its place only if the body is exactly one value. NULL for a body that
    is NULL, not UTF-8 or not JSON.
    """
    text = body.cast("string")
    marked = F.concat(F.lit("["), text, F.lit(","), F.xxhash64(body).cast("string"), F.lit("]"))
    return F.when(F.is_valid_utf8(text), F.try_parse_json(marked))


def whole_object(parsed: Column, body: Column) -> Column:
    """The JSON object that ``body`` consists of, as a variant, else NULL.

    ``parsed`` is :func:`parse_body` of it, from an earlier projection, so
    that the body is parsed once."""
    only = F.try_variant_get(parsed, "$[1]", "bigint") == F.xxhash64(body)
    value = F.try_variant_get(parsed, "$[0]", "variant")
    return F.when(only & _is_object(value), value)


def whole_fields(parsed: Column, body: Column, spec: str) -> Column:
    """The fields named in ``spec`` (those of a struct type, in SQL) of the
    object that ``body`` consists of, else NULL. ``parsed`` is as for
    :func:`whole_object`; this reads the fields where they are and copies
    nothing else of the body."""
    only = F.try_variant_get(parsed, "$[1]", "bigint") == F.xxhash64(body)
    return F.when(only, F.try_variant_get(parsed, "$[0]", f"struct<{spec}>"))


def _is_object(v: Column) -> Column:
    # A struct cast succeeds only on an object and reads a single key, so the
    # test costs the same for a tiny body and a body with a long trace.
    return F.try_variant_get(v, "$", "struct<`_`:variant>").isNotNull()


def _is_array(v: Column) -> Column:
    return F.try_variant_get(v, "$", "array<variant>").isNotNull()


def get(v: Column, key: str) -> Column:
    """Field ``key`` of a variant object as a variant (SQL NULL when absent)."""
    return F.try_variant_get(v, f"$.{key}", "variant")


def fields(v: Column, names: list[str]) -> Column:
    """Struct of the named fields of a variant object, each a variant.

    NULL when ``v`` is not an object; a field is NULL when its key is
    absent. One struct cast reads all keys at once.
    """
    spec = ",".join(f"`{n}`:variant" for n in names)
    return F.try_variant_get(v, "$", f"struct<{spec}>")


def json_type(v: Column) -> Column:
    """JSON type of a variant: 'absent', 'null', 'string', 'integer',
    'number', 'boolean', 'object' or 'array'.

    Integers are JSON numbers written without fraction or exponent; a number
    such as ``1.0`` or ``1e3`` is 'number'.
    """
    # Containers are recognised by cast before schema_of_variant is called,
    # which then only ever describes a scalar.
    sch = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit("absent"))
        .when(F.is_variant_null(v), F.lit("null"))
        .when(_is_object(v), F.lit("object"))
        .when(_is_array(v), F.lit("array"))
        .when(sch == "STRING", F.lit("string"))
        .when(sch.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.lit("integer"))
        .when(sch == "BOOLEAN", F.lit("boolean"))
        .otherwise(F.lit("number"))
    )


def scalar_type(v: Column) -> Column:
    """Spark type name of a variant value (``STRING``, ``BIGINT``, ``VOID``
    for JSON null, ...); NULL when the key is absent.

    Cheaper than :func:`json_type` when only scalar types matter; a
    container gets its full schema text, which never equals a scalar name.
    """
    return F.schema_of_variant(v)


def allows(v_type: Column, *names: str) -> Column:
    """True when a :func:`scalar_type` is absent, JSON null or one of ``names``
    ('string' or 'integer')."""
    allowed = ["VOID"]
    for n in names:
        allowed += {"string": ["STRING"], "integer": ["BIGINT", "INT", "SMALLINT", "TINYINT"]}[n]
    return v_type.isNull() | v_type.isin(*allowed)


def is_wide_integer(v: Column) -> Column:
    """True for an integer beyond 64 bits. A variant holds integers of up to
    38 digits exactly; longer ones become floating-point numbers."""
    value = F.try_variant_get(v, "$", "decimal(38,0)")
    beyond = F.abs(value) > F.lit(2**63 - 1).cast("decimal(38,0)")
    return F.coalesce(F.schema_of_variant(v).rlike(r"^DECIMAL\(\d+,0\)$") & beyond, F.lit(False))


# The helpers below take the JSON type of ``v`` as an optional second
# argument. Jobs compute each field's type once, as a column of an earlier
# projection, and pass that column in: the generated code then evaluates the
# type test once per field instead of once per use.


def as_string(v: Column, t: Column | None = None) -> Column:
    """Text of a JSON string value, else NULL."""
    t = json_type(v) if t is None else t
    return F.when(t == "string", F.try_variant_get(v, "$", "string"))


def as_long(v: Column, t: Column | None = None) -> Column:
    """Value of a JSON integer that fits in 64 bits, else NULL."""
    t = json_type(v) if t is None else t
    return F.when(t == "integer", F.try_variant_get(v, "$", "bigint"))


def is_truthy(v: Column, t: Column | None = None) -> Column:
    """False for an absent key and for ``null``, ``""``, ``0``, ``0.0``,
    ``false``, ``[]`` and ``{}``; true for any other value (``" "`` and
    ``"0"`` included)."""
    t = json_type(v) if t is None else t
    return (
        F.when(t.isin("absent", "null"), F.lit(False))
        .when(t == "string", F.try_variant_get(v, "$", "string") != "")
        .when(t.isin("integer", "number"), F.try_variant_get(v, "$", "double") != 0)
        .when(t == "boolean", F.try_variant_get(v, "$", "boolean"))
        .when(t == "object", F.size(F.try_variant_get(v, "$", "map<string,variant>")) > 0)
        .when(t == "array", F.size(F.try_variant_get(v, "$", "array<variant>")) > 0)
        .otherwise(F.lit(True))
    )


def is_truthy_non_string(v: Column) -> Column:
    """:func:`is_truthy` of a value that is no string, without its type."""
    number = F.try_variant_get(v, "$", "double")
    return F.coalesce(number != 0, ~F.to_json(v).isin("null", "[]", "{}"), F.lit(False))


def as_text(v: Column, t: Column | None = None) -> Column:
    """Any present value rendered as text: strings as they are, integers in
    decimal, other values as their JSON text. NULL when absent or ``null``."""
    t = json_type(v) if t is None else t
    return (
        F.when(t == "string", F.try_variant_get(v, "$", "string"))
        .when(t == "integer", F.try_variant_get(v, "$", "decimal(38,0)").cast("string"))
        .when(t.isin("absent", "null"), F.lit(None).cast("string"))
        .otherwise(F.to_json(v))
    )
