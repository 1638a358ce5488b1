"""Literal edge cases of the typing rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from strata.functions.casts import lenient_date, lenient_int, read_stamp
from strata.functions.stays import stay_bucket
from strata.functions.text import first_token
from strata.session import apply_job_conf


def column(spark, values, fn, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_lenient_int(spark):
    cases = {"12": 12, " 12 ": 12, "12.": 12, "12.7": 12, "-12.7": -12, "+7": 7, ".5": 0, ".": 0,
             "007": 7, "-0": 0, "2147483647": 2147483647, "-2147483648": -2147483648,
             "1e3": None, "95%": None, "1,200": None, "$5": None, "": None, "-": None, "+": None,
             "2147483648": None, "two": None, "1.2.3": None, "\t5\t": 5, None: None}
    assert column(spark, list(cases), lenient_int) == list(cases.values())


def test_lenient_date(spark):
    d = dt.date
    cases = {"2024-03-05": d(2024, 3, 5), "2024-3-5": d(2024, 3, 5), " 2024-03-05 ": d(2024, 3, 5),
             "2024-03-05 10:11:12.123456": d(2024, 3, 5), "2024-03-05T14:00:00": d(2024, 3, 5),
             "2024-03": d(2024, 3, 1), "2024": d(2024, 1, 1), "2024-03T14:00:00": d(2024, 3, 1),
             "05/03/2024": None, "2024/03/05": None, "2019-02-30": None, "2024-13-01": None,
             "TBD": None, "": None, "2024-03-05x": None, None: None}
    assert column(spark, list(cases), lenient_date) == list(cases.values())


def test_read_stamp(spark):
    got = column(spark, ["2024-01-02 03:04:05", "2024-1-02 03:04:05", "2024-01-02", "junk", None], read_stamp)
    assert got == [dt.datetime(2024, 1, 2, 3, 4, 5), None, None, None, None]


def test_first_token(spark):
    cases = {"Ana Lee": "Ana", "Ana": "Ana", " Ana": "", "": "", "Ana\tLee": "Ana\tLee",
             "Ana Lee": "Ana Lee", "Ñаn  Lee ": "Ñаn", None: None}
    assert column(spark, list(cases), first_token) == list(cases.values())


def test_stay_bucket(spark):
    cases = {-1: "Short Stay", 0: "Short Stay", 4: "Short Stay", 5: "Mid Stay", 10: "Mid Stay",
             11: "Long Stay", None: "Long Stay"}
    assert column(spark, list(cases), stay_bucket, "int") == list(cases.values())


def test_column_operators_ignore_unknown_names(spark):
    from strata.operators.columns import drop_columns, rename_columns, select_columns
    df = spark.createDataFrame([(1, "a", "x")], "k int, host_name string, other string")
    assert rename_columns(df, {"host_name": "hosts_fullname", "missing": "m"}).columns == \
        ["k", "hosts_fullname", "other"]
    assert drop_columns(df, ["other", "no_such_column"]).columns == ["k", "host_name"]
    assert select_columns(df, ["other", "k"]).columns == ["other", "k"]


def test_sink_schema_conversion(spark):
    from pyspark.sql.types import DateType, IntegerType
    from strata.functions.casts import convert_to_schema
    df = spark.createDataFrame([(" 7 ", "2024-3-5", "keep")], "a string, d string, z string")
    assert convert_to_schema(df, {}).collect() == df.collect()
    out = convert_to_schema(df, {"a": IntegerType(), "d": DateType(), "absent": IntegerType()})
    assert out.columns == ["a", "d", "z"]
    assert tuple(out.first()) == (7, dt.date(2024, 3, 5), "keep")


def test_usual_texts_are_cast_without_trimming(spark):
    """The test of a usual shape comes first, so most values need no other."""
    plan = spark.range(1).selectExpr("string(id) v").select(
        lenient_int("v").alias("i"), lenient_date("v").alias("d"), read_stamp("v").alias("t"))._jdf.queryExecution().analyzed().toString()
    assert plan.count("CASE WHEN RLIKE(v#") + plan.count("CASE WHEN v#") == 3
    cases = {"12\n": 12, "12.5\n": 12, "999999999": 999999999, "9999999999": None, "12\x01": None}
    assert column(spark, list(cases), lenient_int) == list(cases.values())
    assert column(spark, ["2023-02-29", "2024-02-29\n", "2024-02-29"], lenient_date) == [None, dt.date(2024, 2, 29), dt.date(2024, 2, 29)]
    assert column(spark, ["2023-02-29 00:00:00", "2024-01-01 24:00:00"], read_stamp) == [None, None]


def test_jobs_generate_methods_that_the_jvm_compiles(spark):
    apply_job_conf(spark)
    assert int(spark.conf.get("spark.sql.codegen.hugeMethodLimit")) == 8000
