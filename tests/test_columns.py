"""Column rules: exact half-up percentages, truncated integer means, member names."""

from pyspark.sql import functions as F

from vitrina.functions import int_mean, member, pct_half_up, ratio_half_up


def test_percentages_round_half_away_from_zero(spark):
    df = spark.createDataFrame(
        [(12.345, 100.0), (1.0, 3.0), (2.0, 3.0), (-1.0, 8.0), (5.0, 0.0), (None, 1.0), (1.005, 1.0)],
        "a double, b double")
    got = [r[0] for r in df.select(pct_half_up("a", "b")).collect()]
    assert got == [12.35, 33.33, 66.67, -12.5, None, None, 100.5]
    one = [r[0] for r in df.select(ratio_half_up("a", "b", 1)).collect()]
    assert one[:4] == [0.1, 0.3, 0.7, -0.1]


def test_integer_mean_truncates_and_ignores_nulls(spark):
    df = spark.createDataFrame([(1,), (2,), (None,), (4,)], "x int")
    assert df.agg(int_mean("x")).first()[0] == 2
    assert spark.createDataFrame([(None,)], "x int").agg(int_mean("x")).first()[0] is None


def test_member_names_are_upper_without_trailing_blanks(spark):
    # made-up names for the test
    df = spark.createDataFrame([("San José ",), (" lima",), ("Miércoles",)], "n string")
    assert [r[0] for r in df.select(member("n")).collect()] == ["SAN JOSÉ", " LIMA", "MIÉRCOLES"]


def test_date_key_is_utc_whatever_the_session_zone(spark):
    import datetime as dt

    from vitrina.functions import date_key
    df = spark.createDataFrame([(dt.datetime(2025, 1, 1, 3, 30, tzinfo=dt.timezone.utc),)], "ts timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Costa_Rica", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert df.select(date_key("ts")).first()[0] == 20250101
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_integer_mean_truncates_in_large_groups(spark):
    """4 million values, all 13 but one: the mean is just below 13."""
    values = spark.range(4_000_000).select(F.when(F.col("id") == 0, 12).otherwise(13).alias("x"), F.lit(None).cast("int").alias("none"))
    assert tuple(values.agg(int_mean("x"), int_mean("none")).first()) == (12, None)
