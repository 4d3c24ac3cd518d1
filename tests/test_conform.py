"""Record conversion helpers."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyline.operators.conform import conform, present_values


def test_conform_fills_defaults_and_drops_extras(spark):
    df = spark.createDataFrame([("u1", 2, "extra")], "userId string, quotesNumber int, other string")
    target = T.StructType([T.StructField("userId", T.StringType()),
                           T.StructField("quotesNumber", T.LongType()),
                           T.StructField("deduplicatedNumber", T.IntegerType()),
                           T.StructField("forwarded", T.BooleanType())])
    out = conform(df, target, {"deduplicatedNumber": F.lit(0), "forwarded": F.lit(False)})
    assert [(f.name, f.dataType) for f in out.schema.fields] == \
        [(f.name, f.dataType) for f in target.fields]
    assert [tuple(r) for r in out.collect()] == [("u1", 2, 0, False)]


def test_conform_refuses_values_that_do_not_fit(spark):
    df = spark.createDataFrame([(1e20,)], "x double")
    with pytest.raises(Exception):
        conform(df, T.StructType([T.StructField("x", T.IntegerType())])).collect()


def test_present_values_unwraps_optional_structs(spark):
    df = spark.createDataFrame([((1, "a"),), (None,)], "v struct<n:int,s:string>")
    assert [tuple(r) for r in present_values(df, "v").collect()] == [(1, "a")]
