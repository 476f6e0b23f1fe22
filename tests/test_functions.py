"""Column functions: decoding, date parsing, name splitting, availability, dtypes."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cryoledger import codebooks as cb
from cryoledger.functions import (
    code_text,
    decode,
    parse_collection_date,
    spark_type_for,
)


def test_decode_keeps_unknown_codes_as_text(spark):
    df = spark.createDataFrame([(0.0,), (4.0,), (9.0,), (1.5,), (None,)], "c double")
    out = [r[0] for r in df.select(decode(F.col("c"), cb.CANCER_TYPE)).collect()]
    assert out == ["Control", "Testicular", "9", "1.5", None]


def test_code_text_of_large_whole_numbers(spark):
    df = spark.createDataFrame([(12.0,), (1e15,), (1e20,)], "c double")
    assert [r[0] for r in df.select(code_text(F.col("c"))).collect()] == ["12", "1000000000000000", "100000000000000000000"]


def test_collection_date_forms(spark):
    df = spark.createDataFrame([("2020-01-05",), ("1/5/2020",), ("12/25/2020",), ("2020-01-05 10:30:00",), (None,)], "t string")
    out = [r[0] for r in df.select(parse_collection_date(F.col("t"))).collect()]
    assert out == [
        dt.datetime(2020, 1, 5),
        dt.datetime(2020, 1, 5),
        dt.datetime(2020, 12, 25),
        dt.datetime(2020, 1, 5, 10, 30),
        None,
    ]


@pytest.mark.parametrize("text", ["2020/01/05", "Jan 5 2020", "2020-01-05T10:00:00", "5.1.2020"])
def test_collection_date_of_another_form_fails(spark, text):
    df = spark.createDataFrame([(text,)], "t string")
    with pytest.raises(PySparkException):
        df.select(parse_collection_date(F.col("t"))).collect()


def test_dtype_mapping():
    assert [spark_type_for(d) for d in ["int64", "float64", "bool", "datetime64[ns]", "object", "str", "category"]] == [
        "bigint", "double", "boolean", "timestamp_ntz", "string", "string", "string"
    ]
    with pytest.raises(ValueError):
        spark_type_for("complex128")
