"""Lenient, schema-fixed decoding of JSON payloads with Spark's VARIANT type.

A payload is accepted only if it is exactly one JSON object, optionally with
JSON white space around it. ``try_parse_json`` alone accepts text after the
first value, so :func:`is_single_object` checks the bracket structure outside
string literals as well. Repeated members resolve to the last one (session
setting ``spark.sql.variant.allowDuplicateKeys``).

Members are read by kind: a string member is taken verbatim, a number or a
boolean as its JSON text, a missing member or JSON null as null; an object or
an array where a scalar is expected is a type error.

Decoding runs as staged projections (:func:`parse_members`): the payload is
parsed once, each member extracted once and its kind computed once, and the
later stages read those columns. Catalyst keeps such non-cheap expressions in
separate projections instead of inlining them into every use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A JSON string literal, written with possessive quantifiers so that long
# payloads do not exhaust the regex engine's stack.
_STRING_LITERAL = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_JSON_SPACE = "[ \t\r\n]*"


def parse(payload: Column) -> Column:
    """VARIANT of a payload, or null when it is not valid JSON."""
    return F.try_parse_json(payload)


def _step(bracket: Column) -> Column:
    return F.when(bracket.isin("{", "["), 1).otherwise(-1)


def _closes_once(brackets: Column) -> Column:
    """The bracket sequence returns to depth zero exactly once, at its end."""
    step = _step
    walk = F.aggregate(
        F.split(brackets, ""),
        F.struct(F.lit(0).alias("d"), F.lit(0).alias("z")),
        lambda acc, c: F.struct(
            (acc["d"] + step(c)).alias("d"),
            (acc["z"] + F.when(acc["d"] + step(c) == 0, 1).otherwise(0)).alias("z")),
        lambda acc: (acc["z"] == 1) & (acc["d"] == 0))
    # Flat objects, the common case, skip the walk.
    return F.when(brackets == "{}", F.lit(True)).otherwise(walk)


def is_single_object(payload: Column, parsed: Column) -> Column:
    """True when the payload is one JSON object and nothing else but white space."""
    outside = F.regexp_replace(payload, _STRING_LITERAL, '"')
    brackets = F.regexp_replace(outside, r"[^\[\]{}]", "")
    return (
        parsed.isNotNull()
        & F.startswith(F.schema_of_variant(parsed), F.lit("OBJECT"))
        & outside.rlike(f"^{_JSON_SPACE}\\{{")
        & outside.rlike(f"\\}}{_JSON_SPACE}\\z")
        & _closes_once(brackets)
    )


def kind_of_schema(schema: Column) -> Column:
    """JSON kind from a ``schema_of_variant`` string (null stays null)."""
    return (
        F.when(schema.isNull(), F.lit(None).cast("string"))
        .when(schema == "STRING", "string")
        .when(schema == "BOOLEAN", "boolean")
        .when(schema == "VOID", "null")
        .when(F.startswith(schema, F.lit("OBJECT")), "object")
        .when(F.startswith(schema, F.lit("ARRAY")), "array")
        .otherwise("number")
    )


def kind(value: Column) -> Column:
    """JSON kind of a VARIANT value: string, number, boolean, null, object, array."""
    return kind_of_schema(F.schema_of_variant(value))


def member(parsed: Column, path: str) -> Column:
    """The VARIANT value at a path such as ``$.name`` (null when missing)."""
    return F.variant_get(parsed, path, "variant")


def parse_members(df: DataFrame, payload: str, members: dict[str, str]) -> DataFrame:
    """Add ``_v`` (parsed payload), ``_obj`` (one JSON object) and per member
    ``_m_<name>`` (its VARIANT) and ``_k_<name>`` (its JSON kind).

    ``members`` maps a short name to a JSON path.
    """
    staged = df.withColumn("_v", parse(F.col(payload)))
    staged = staged.select(
        "*", is_single_object(F.col(payload), F.col("_v")).alias("_obj"),
        *[member(F.col("_v"), path).alias(f"_m_{name}") for name, path in members.items()])
    staged = staged.select(
        "*", *[F.schema_of_variant(F.col(f"_m_{name}")).alias(f"_s_{name}") for name in members])
    return staged.select(
        *[c for c in staged.columns if not c.startswith("_s_")],
        *[kind_of_schema(F.col(f"_s_{name}")).alias(f"_k_{name}") for name in members])


def member_text(name: str, payload: str = "payload", parent: str | None = None) -> Column:
    """A parsed member as text: strings verbatim, numbers and booleans as JSON text.

    ``parent`` names the member whose object holds this one, if it is not the payload itself.
    """
    value = F.try_variant_get(F.col(f"_m_{name}"), "$", "string")
    return F.when(F.col(f"_k_{name}") == "number", _as_spelled(name, value, payload, parent)).otherwise(value)


# A string with what follows it if it names a member, or a bracket on its own.
_TOKEN = rf'{_STRING_LITERAL}(?:{_JSON_SPACE}:{_JSON_SPACE}(?:[\[{{]|-?[0-9][0-9.eE+-]*+)?)?|[\[\]{{}}]'


def _as_spelled(name: str, value: Column, payload: str, parent: str | None) -> Column:
    """A number as the payload spells it: VARIANT shortens ``1.50`` and rounds very long ids.

    Other objects inside the payload may have a member of the same name, so the walk over
    the payload's brackets keeps the names of the objects and arrays that it is in.
    """
    around = F.array(F.lit(""), *([F.lit(parent)] if parent else []))
    start = F.struct(F.array().cast("array<string>").alias("inside"), F.lit(None).cast("string").alias("found"))

    def step(at: Column, token: Column) -> Column:
        own = F.regexp_extract(token, f'^"(.*)"{_JSON_SPACE}:', 1)
        inside = (F.when(token.rlike(r"[\[{]\z"), F.concat(at["inside"], F.array(own)))
                  .when(token.isin("]", "}"), F.slice(at["inside"], F.lit(1), F.greatest(F.size(at["inside"]) - 1, F.lit(0))))
                  .otherwise(at["inside"]))
        number = F.regexp_extract(token, f'"{_JSON_SPACE}:{_JSON_SPACE}(-?[0-9][0-9.eE+-]*+)\\z', 1)
        here = (at["inside"] == around) & (own == name) & (number != "")
        return F.struct(inside.alias("inside"), F.when(here, number).otherwise(at["found"]).alias("found"))

    tokens = F.regexp_extract_all(payload, F.lit(_TOKEN), F.lit(0))
    return F.coalesce(F.aggregate(tokens, start, step, lambda at: at["found"]), value)


def scalar_ok(name: str) -> Column:
    """False when the parsed member holds an object or an array."""
    return ~F.coalesce(F.col(f"_k_{name}").isin("object", "array"), F.lit(False))


def lenient_int(name: str) -> tuple[Column, Column]:
    """A parsed 32-bit integer member read leniently, and whether it is acceptable.

    A JSON integer is taken as is, a fraction truncated toward zero, a string
    of an optional sign and digits converted; a missing member, JSON null or
    an empty string gives 0. Booleans, objects, arrays, other strings and
    values outside the int range are not acceptable.
    """
    k = F.col(f"_k_{name}")
    value_var = F.col(f"_m_{name}")
    as_text = F.try_variant_get(value_var, "$", "string")
    value = (
        F.when(k.isNull() | (k == "null"), F.lit(0))
        .when(k == "number", F.try_variant_get(value_var, "$", "int"))
        .when((k == "string") & (as_text == ""), F.lit(0))
        .when((k == "string") & as_text.rlike(r"^[+-]?[0-9]+\z"), as_text.try_cast("int"))
    )
    return value.cast("int"), value.isNotNull()


def materialized(df: DataFrame) -> DataFrame:
    """The same rows, with later filters kept above the decoding projections.

    Catalyst pushes a filter on a derived column (such as the reject reason)
    below the projections that compute it and inlines the whole expression,
    so the payload would be parsed again inside the filter. Re-emitting each
    row through a one-element generator makes the columns generator outputs,
    which filters are not pushed below.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
