"""Converting rows to another record type by field name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def conform(df: DataFrame, schema: T.StructType, defaults: dict[str, Column] | None = None) -> DataFrame:
    """Rows of ``df`` as records of ``schema``, matched by field name.

    Fields missing from ``df`` take their default (null when none is given);
    fields of ``df`` outside the schema are dropped; types are cast by
    ``DataFrame.to`` with ANSI rules, so a value that does not fit the target
    type fails the job instead of turning null.
    """
    defaults = defaults or {}
    have = set(df.columns)
    filled = df.select(
        *[F.col(f.name) if f.name in have else defaults.get(f.name, F.lit(None)).cast(f.dataType)
          .alias(f.name) for f in schema.fields])
    return filled.to(schema)


def present_values(df: DataFrame, value: str) -> DataFrame:
    """Unwrap an optional struct column: drop rows where it is null, expand its fields."""
    return df.where(F.col(value).isNotNull()).select(f"{value}.*")


def from_tree(tree: Column, schema: T.StructType) -> Column:
    """A JSON tree (VARIANT) as a record of ``schema``, by field name.

    Missing members are null and others ignored. A tree that is no object, or whose
    members do not fit their types, gives null.
    """
    return F.try_variant_get(tree, "$", schema.simpleString())
