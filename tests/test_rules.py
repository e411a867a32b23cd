"""Cleaning and audit rules on rows built here, including missing values."""

from datetime import datetime

from pyspark.sql import functions as F

from hackney.operators.quality import broken_rules, clean, keep_flag
from hackney.sources.trips import FHV, HVFHV, YELLOW, YELLOW_TYPED, typed_select

T0 = datetime(2020, 5, 1, 10, 0, 0)
T1 = datetime(2020, 5, 1, 10, 20, 0)
NAN = float("nan")


def yellow_rows(spark, rows):
    base = dict(tpep_pickup_datetime=T0, tpep_dropoff_datetime=T1, passenger_count=1.0,
                trip_distance=2.0, PULocationID=1, DOLocationID=2, payment_type=1,
                fare_amount=10.0, tip_amount=1.0, total_amount=12.0, airport_fee=0.0)
    data = [tuple({**base, **r}[f] for f in YELLOW_TYPED.fieldNames()) for r in rows]
    df = typed_select(spark.createDataFrame(data, YELLOW_TYPED), YELLOW_TYPED)
    return df.withColumn("year", F.year("tpep_pickup_datetime"))


def test_missing_values_do_not_break_rules(spark):
    df = yellow_rows(spark, [
        {"passenger_count": None},             # NULL passengers: kept
        {"passenger_count": NAN},              # NaN passengers: NULL, kept
        {"trip_distance": 100.0, "fare_amount": 350.0},   # boundaries: kept
        {"trip_distance": 0.0}, {"trip_distance": 100.01}, {"fare_amount": 0.0},
        {"fare_amount": 350.01}, {"tpep_dropoff_datetime": T0},
        {"tpep_dropoff_datetime": datetime(2020, 5, 1, 9, 0)},
        {"passenger_count": 0.0}, {"passenger_count": 10.0},
        {"tpep_pickup_datetime": datetime(2001, 1, 1), "tpep_dropoff_datetime": datetime(2001, 1, 1, 1)},
    ])
    kept = clean(df, YELLOW).collect()
    assert len(kept) == 3
    assert df.where(~keep_flag(YELLOW)).count() + len(kept) == df.count()


def test_ten_passengers_is_a_cleaning_rule_only(spark):
    df = yellow_rows(spark, [{"passenger_count": 10.0}, {"passenger_count": 0.0}])
    names = [r[0] for r in df.select(broken_rules(YELLOW, YELLOW.audit_rules)).collect()]
    assert names == [[], ["no_passengers"]]


def test_broken_rules_listed_in_order(spark):
    df = yellow_rows(spark, [{"tpep_dropoff_datetime": T0, "trip_distance": 0.0, "fare_amount": 400.0}])
    assert df.select(broken_rules(YELLOW, YELLOW.audit_rules)).first()[0] == [
        "zero_duration", "distance_nonpositive", "fare_over_350"]


def test_fhv_row_without_dropoff_is_kept(spark):
    df = spark.createDataFrame(
        [("B1", T0, None, None, None, None), ("B1", T1, T0, 1, 2, 1)],
        "dispatching_base_num string, pickup_datetime timestamp_ntz, dropOff_datetime timestamp_ntz, "
        "PUlocationID int, DOlocationID int, SR_Flag long").withColumn("year", F.year("pickup_datetime"))
    assert clean(df, FHV).count() == 1


def test_hvfhv_trip_time_rule(spark):
    df = spark.createDataFrame(
        [(T0, T1, 2.0, 0, 10.0), (T0, T1, 2.0, 600, 10.0), (T0, T1, None, 600, None)],
        "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, trip_miles double, "
        "trip_time long, base_passenger_fare double").withColumn("year", F.year("pickup_datetime"))
    assert clean(df, HVFHV).count() == 2
