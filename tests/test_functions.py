"""Column functions on hand-built rows, including odd values."""

from __future__ import annotations

import math


from pacekit.functions import (
    age_at_event,
    distance_km,
    is_decimal_text,
    iso_date_year,
    performance_band,
    speed_from_text,
)


def _one_column(spark, values, ddl):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {ddl}")


def _values(df, expr):
    return [r[0] for r in df.orderBy("i").select(expr).collect()]


def test_speed_text(spark):
    df = _one_column(spark, ["8.5", "n/a", "", None, " 9.5 ", "9,850", "-", "12", ".5", "1e5"], "string")
    got = _values(df, speed_from_text("v"))
    assert got == [8.5, None, None, None, 9.5, None, None, 12.0, 0.5, None]
    assert _values(df, is_decimal_text("v")) == [True, False, False, None, True, False, False, True, True, False]


def test_age_at_event(spark):
    df = spark.createDataFrame([(0, 2018, 1978.0), (1, 2018, None), (2, None, 1978.9)], "i int, y int, b double")
    assert _values(df, age_at_event("y", "b")) == [40, None, None]


def test_iso_date_year(spark):
    df = _one_column(spark, ["2018-01-06", "06.01.2018", None, "2019-02-30", "14.-15.06.2019", " 2019-06-15"], "string")
    assert _values(df, iso_date_year("v")) == [2018, None, None, None, None, None]


def test_distance_km(spark):
    df = _one_column(spark, ["63.5km", "50mi", "24h", "250km/6 stages", "open", None, "Backyard (6.7km loops)"], "string")
    got = _values(df, distance_km("v"))
    assert got == [63.5, 50.0, 24.0, 250.0, None, None, 6.699999809265137]


def test_performance_bands(spark):
    values = [2.5, float("nan"), 2.0, 1.0, 0.0, -1.0, -1.5, -2.0, -2.5, None]
    df = _one_column(spark, values, "double")
    assert _values(df, performance_band("v")) == [
        "Exceptional", "Exceptional", "Above Average", "Above Average", "Average", "Average",
        "Below Average", "Below Average", "Needs Improvement", "Needs Improvement",
    ]
    assert math.isnan(values[1])


def test_functions_stay_in_jvm(spark):
    df = _one_column(spark, ["8.5"], "string").select(speed_from_text("v"), distance_km("v"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "BatchEvalPython" not in plan
