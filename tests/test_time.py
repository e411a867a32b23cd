"""Rounding to the hour and the holiday calendar."""

from datetime import date, datetime

from hackney.functions.time import holiday_calendar, round_to_hour


def test_round_to_hour_ties_to_even(spark):
    times = [datetime(2024, 3, 1, 0, 30), datetime(2024, 3, 1, 1, 30), datetime(2024, 3, 1, 2, 30),
             datetime(2024, 3, 1, 2, 30, 1), datetime(2024, 3, 1, 23, 45), datetime(2024, 3, 1, 5, 29, 59, 999999)]
    df = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz")
    got = [r[0] for r in df.select(round_to_hour("t")).collect()]
    assert got == [datetime(2024, 3, 1, 0), datetime(2024, 3, 1, 2), datetime(2024, 3, 1, 2),
                   datetime(2024, 3, 1, 3), datetime(2024, 3, 2, 0), datetime(2024, 3, 1, 5)]


def test_round_to_hour_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(datetime(2021, 3, 14, 2, 40),)], "t timestamp_ntz")
        assert df.select(round_to_hour("t")).first()[0] == datetime(2021, 3, 14, 3)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_federal_holidays_2024(spark):
    cal = holiday_calendar(spark, 2024, 2024)
    days = sorted(r[0] for r in cal.select("holiday_date").collect())
    assert days == [date(2024, 1, 1), date(2024, 1, 15), date(2024, 2, 19), date(2024, 5, 27),
                    date(2024, 6, 19), date(2024, 7, 4), date(2024, 9, 2), date(2024, 10, 14),
                    date(2024, 11, 11), date(2024, 11, 28), date(2024, 12, 25)]


def test_observed_days(spark):
    cal = {r[0] for r in holiday_calendar(spark, 2020, 2022).select("holiday_date").collect()}
    # Juneteenth 2021 and 2022, Independence Day 2021, Christmas 2021 and New Year 2022 fall on weekends.
    for d in (date(2021, 6, 18), date(2022, 6, 20), date(2021, 7, 5), date(2021, 12, 24), date(2021, 12, 31)):
        assert d in cal
    assert date(2020, 6, 19) not in cal
    assert cal == set(r[0] for r in holiday_calendar(spark, 2020, 2022).select("holiday_date").distinct().collect())


def test_late_evening_belongs_to_next_day(spark):
    from hackney.plans.weather import with_holiday
    df = spark.createDataFrame([(datetime(2024, 7, 3, 23, 45),), (datetime(2024, 7, 3, 23, 15),), (None,)],
                               "t timestamp_ntz")
    got = [r[0] for r in with_holiday(df, "t", holiday_calendar(spark, 2024, 2024)).select("is_holiday").collect()]
    assert sorted(got) == [False, False, True]

