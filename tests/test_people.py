import datetime as dt

from pyspark.sql import functions as F

from auditorium.functions.people import age_years, bdate_form, sex_label


def test_ages_and_forms(spark):
    rows = [("29.2.2000",), ("1.3.2000",), ("15.12",), (None,), ("1.1.1990",), ("31.2.1990",),
            ("01.02.2023",), ("1.1.20001",), ("abc",)]
    df = spark.createDataFrame(rows, "b string")
    got = df.select(age_years(F.col("b"), dt.date(2023, 2, 28)).alias("age"),
                    bdate_form(F.col("b")).alias("form")).collect()
    assert [r["age"] for r in got] == [23, 22, None, None, 33, None, 0, None, None]
    assert [r["form"] for r in got] == ["full_valid", "full_valid", "day_month", "missing", "full_valid",
                                        "full_invalid", "full_valid", "other", "other"]


def test_sex_labels(spark):
    df = spark.createDataFrame([(1,), (2,), (0,), (None,)], "s int")
    assert [r[0] for r in df.select(sex_label(F.col("s"))).collect()] == ["Female", "Male", "0", None]
