"""Time expressions over wall-clock timestamps without zone.

All arithmetic here is on ``timestamp_ntz`` fields, so results do not depend
on the session time zone or on daylight-saving gaps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_HALF_HOUR_MICROS = 1_800_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_start(ts: Column | str) -> Column:
    """The timestamp truncated to its clock hour, still without zone."""
    t = _col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t),
                                F.lit(0), F.lit(0))


def round_to_hour(ts: Column | str) -> Column:
    """Nearest clock hour, ties to the even hour (00:30 -> 00:00, 01:30 -> 02:00).

    Hours since the epoch and hours of the day have the same parity, so the
    tie rule only needs the hour of day.
    """
    t = _col(ts)
    start = hour_start(t)
    into = F.timestamp_diff("MICROSECOND", start, t)
    up = (into > _HALF_HOUR_MICROS) | ((into == _HALF_HOUR_MICROS) & (F.hour(t) % 2 == 1))
    return F.when(up, start + F.expr("INTERVAL 1 HOUR")).otherwise(start)


def duration_seconds(start: Column | str, end: Column | str) -> Column:
    """end minus start in seconds, with the microsecond fraction."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(1_000_000.0)


def month_start(ts: Column | str) -> Column:
    """First day of the timestamp's calendar month, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def day_label(month: Column, day: Column) -> Column:
    """Unpadded ``day-month`` text, for example ``5-1`` for 5 January."""
    return F.concat_ws("-", day.cast("string"), month.cast("string"))


def year_range_filter(ts: Column | str, first_year: int, last_year: int) -> Column:
    """``first_year <= year(ts) <= last_year`` as a half-open timestamp range.

    A plain comparison on the raw column is pushed down into the Parquet
    scan, while ``year(ts)`` would not be.
    """
    t = _col(ts)
    lo = F.lit(f"{first_year:04d}-01-01 00:00:00").cast("timestamp_ntz")
    hi = F.lit(f"{last_year + 1:04d}-01-01 00:00:00").cast("timestamp_ntz")
    return (t >= lo) & (t < hi)


def holidays(years: DataFrame) -> DataFrame:
    """US federal holidays of the years in column ``y``: holiday_date, name, is_observed.

    Fixed-date holidays falling on a Saturday are also observed on the
    Friday before, those on a Sunday on the Monday after.  Floating holidays
    follow their weekday rules.  Juneteenth counts from 2021; the other rules
    hold in every year.  No date occurs twice.  A New Year's Day on a Saturday
    adds 31 December of the year before.
    """
    y = F.col("y")

    def nth_weekday(month: int, weekday: str, n: int) -> Column:
        first = F.make_date(y, F.lit(month), F.lit(1))
        return F.date_add(F.next_day(F.date_sub(first, 1), weekday), 7 * (n - 1))

    def last_weekday(month: int, last_day: int, weekday: str) -> Column:
        return F.next_day(F.date_sub(F.make_date(y, F.lit(month), F.lit(last_day)), 7), weekday)

    def fixed(month: int, day: int) -> Column:
        return F.make_date(y, F.lit(month), F.lit(day))

    def entry(name: str, day: Column, observed: bool, since: int | None = None) -> Column:
        d = day if since is None else F.when(y >= since, day)
        return F.struct(F.lit(name).alias("name"), d.alias("day"), F.lit(observed).alias("observed"))

    entries = F.array(
        entry("New Year's Day", fixed(1, 1), True),
        entry("Martin Luther King Jr. Day", nth_weekday(1, "Mon", 3), False),
        entry("Washington's Birthday", nth_weekday(2, "Mon", 3), False),
        entry("Memorial Day", last_weekday(5, 31, "Mon"), False),
        entry("Juneteenth National Independence Day", fixed(6, 19), True, since=2021),
        entry("Independence Day", fixed(7, 4), True),
        entry("Labor Day", nth_weekday(9, "Mon", 1), False),
        entry("Columbus Day", nth_weekday(10, "Mon", 2), False),
        entry("Veterans Day", fixed(11, 11), True),
        entry("Thanksgiving", nth_weekday(11, "Thu", 4), False),
        entry("Christmas Day", fixed(12, 25), True),
    )
    base = years.select(F.explode(entries).alias("h")).select("h.*").where(F.col("day").isNotNull())
    dow = F.dayofweek("day")  # 1 Sunday .. 7 Saturday
    free_day = F.when(dow == 7, F.date_sub("day", 1)).when(dow == 1, F.date_add("day", 1))
    days = F.array(F.struct(F.col("day"), F.lit(False).alias("is_observed")),
                   F.struct(F.when(F.col("observed"), free_day).alias("day"), F.lit(True).alias("is_observed")))
    return (base.select("name", F.explode(days).alias("d")).where("d.day IS NOT NULL")
            .select(F.col("d.day").alias("holiday_date"), "name", "d.is_observed"))


def holiday_calendar(spark: SparkSession, first_year: int = 1900,
                     last_year: int = 2199) -> DataFrame:
    """:func:`holidays` of a range of years; about 12 rows per year."""
    return holidays(spark.range(first_year, last_year + 1).select(F.col("id").cast("int").alias("y")))
