"""Typed readers for the four trip services.

Monthly trip files drift in physical types (a location id is int32 in one
year and int64 in another; ``airport_fee`` is an always-NULL int32 in old
files).  Each physical layout is read with its own declared schema, cast to
one typed schema and unioned by name.  Floating NaN becomes NULL on the way
in, so rules and aggregates treat it as missing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (DataType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampNTZType)

from hackney.sources.tables import read_table

TS = TimestampNTZType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
STRING = StringType()


def schema(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


# Typed columns kept for each service, in output order.
YELLOW_TYPED = schema(
    ("tpep_pickup_datetime", TS), ("tpep_dropoff_datetime", TS), ("passenger_count", DOUBLE),
    ("trip_distance", DOUBLE), ("PULocationID", INT), ("DOLocationID", INT),
    ("payment_type", LONG), ("fare_amount", DOUBLE), ("tip_amount", DOUBLE),
    ("total_amount", DOUBLE), ("airport_fee", DOUBLE))

# Physical layouts of the yellow files: recent files and the 2012-2014 files.
YELLOW_LAYOUT = YELLOW_TYPED
YELLOW_LEGACY_LAYOUT = schema(
    ("tpep_pickup_datetime", TS), ("tpep_dropoff_datetime", TS), ("passenger_count", LONG),
    ("trip_distance", DOUBLE), ("PULocationID", LONG), ("DOLocationID", LONG),
    ("payment_type", LONG), ("fare_amount", DOUBLE), ("tip_amount", DOUBLE),
    ("total_amount", DOUBLE), ("airport_fee", INT))

GREEN_TYPED = schema(
    ("lpep_pickup_datetime", TS), ("lpep_dropoff_datetime", TS), ("PULocationID", INT),
    ("DOLocationID", INT), ("passenger_count", DOUBLE), ("trip_distance", DOUBLE),
    ("payment_type", LONG), ("fare_amount", DOUBLE), ("total_amount", DOUBLE),
    ("trip_type", LONG))

FHV_TYPED = schema(
    ("dispatching_base_num", STRING), ("pickup_datetime", TS), ("dropOff_datetime", TS),
    ("PUlocationID", INT), ("DOlocationID", INT), ("SR_Flag", LONG))

HVFHV_TYPED = schema(
    ("hvfhs_license_num", STRING), ("request_datetime", TS), ("on_scene_datetime", TS),
    ("pickup_datetime", TS), ("dropoff_datetime", TS), ("PULocationID", INT),
    ("DOLocationID", INT), ("trip_miles", DOUBLE), ("tolls", DOUBLE), ("bcf", DOUBLE),
    ("sales_tax", DOUBLE), ("congestion_surcharge", DOUBLE), ("airport_fee", DOUBLE),
    ("base_passenger_fare", DOUBLE), ("tips", DOUBLE))

# High-volume rides keep trip_time only for the cleaning rule on it.
HVFHV_WITH_TRIP_TIME = StructType(HVFHV_TYPED.fields[:8] + [StructField("trip_time", LONG, True)]
                                  + HVFHV_TYPED.fields[8:])


@dataclass(frozen=True)
class Service:
    """How one service names its columns, and the periods and rules that apply."""

    name: str
    layouts: tuple[tuple[str, StructType], ...]
    typed: StructType
    pickup: str
    dropoff: str
    pu: str
    do: str
    period: tuple[int, int]
    audit_years: tuple[int, int]
    clean_rules: tuple[str, ...]
    audit_rules: tuple[str, ...]
    distance: str | None = None
    fare: str | None = None
    passengers: str | None = None
    tip: str | None = None
    total: str | None = None
    trip_time: str | None = None


TAXI_AUDIT_RULES = ("zero_duration", "negative_duration", "distance_nonpositive",
                    "distance_over_100", "no_passengers", "fare_nonpositive", "fare_over_350")
TAXI_CLEAN_RULES = TAXI_AUDIT_RULES + ("too_many_passengers",)
FHV_RULES = ("zero_duration", "negative_duration")
HVFHV_RULES = ("zero_duration", "negative_duration", "distance_nonpositive", "distance_over_100",
               "trip_time_nonpositive", "fare_nonpositive", "fare_over_350")

YELLOW = Service(
    name="yellow",
    layouts=(("yellow_trips", YELLOW_LAYOUT), ("yellow_trips_legacy", YELLOW_LEGACY_LAYOUT)),
    typed=YELLOW_TYPED, pickup="tpep_pickup_datetime", dropoff="tpep_dropoff_datetime",
    pu="PULocationID", do="DOLocationID", period=(2012, 2024), audit_years=(2012, 2024),
    clean_rules=TAXI_CLEAN_RULES, audit_rules=TAXI_AUDIT_RULES,
    distance="trip_distance", fare="fare_amount", passengers="passenger_count",
    tip="tip_amount", total="total_amount")

GREEN = Service(
    name="green", layouts=(("green_trips", GREEN_TYPED),), typed=GREEN_TYPED,
    pickup="lpep_pickup_datetime", dropoff="lpep_dropoff_datetime",
    pu="PULocationID", do="DOLocationID", period=(2014, 2024), audit_years=(2014, 2024),
    clean_rules=TAXI_CLEAN_RULES, audit_rules=TAXI_AUDIT_RULES,
    distance="trip_distance", fare="fare_amount", passengers="passenger_count",
    total="total_amount")

FHV = Service(
    name="fhv", layouts=(("fhv_trips", FHV_TYPED),), typed=FHV_TYPED,
    pickup="pickup_datetime", dropoff="dropOff_datetime", pu="PUlocationID", do="DOlocationID",
    period=(2015, 2024), audit_years=(2015, 2024), clean_rules=FHV_RULES, audit_rules=FHV_RULES)

HVFHV = Service(
    name="hvfhv", layouts=(("hvfhv_trips", HVFHV_WITH_TRIP_TIME),), typed=HVFHV_WITH_TRIP_TIME,
    pickup="pickup_datetime", dropoff="dropoff_datetime", pu="PULocationID", do="DOLocationID",
    period=(2019, 2024), audit_years=(2021, 2024), clean_rules=HVFHV_RULES,
    audit_rules=HVFHV_RULES, distance="trip_miles", fare="base_passenger_fare",
    tip="tips", trip_time="trip_time")

SERVICES = (YELLOW, GREEN, FHV, HVFHV)


def typed_exprs(typed: StructType, physical: StructType | None = None) -> list[str]:
    """SQL expressions casting each kept column to its typed form, NaN to NULL in doubles.

    Casts are written only where the physical type differs, and the whole
    projection is handed to Spark as one ``selectExpr``.
    """
    phys = {f.name: f.dataType for f in physical.fields} if physical is not None else {}
    out = []
    for f in typed.fields:
        c = f"`{f.name}`"
        if phys.get(f.name) != f.dataType:
            c = f"CAST({c} AS {f.dataType.simpleString()})"
        if isinstance(f.dataType, DoubleType):
            c = f"nanvl({c}, CAST(NULL AS DOUBLE))"
        out.append(f"{c} AS `{f.name}`")
    return out


def typed_select(df: DataFrame, typed: StructType, physical: StructType | None = None) -> DataFrame:
    """Cast each kept column to its typed form; NaN becomes NULL in doubles."""
    return df.selectExpr(*typed_exprs(typed, physical))


def read_layouts(spark: SparkSession, tables_dir: str,
                 layouts: tuple[tuple[str, StructType], ...], typed: StructType,
                 extra: tuple[str, ...] = ()) -> DataFrame:
    """Read every physical layout with its declared schema and union them typed.

    ``extra`` holds further SQL expressions over the typed columns (such as
    the pickup year), evaluated in the same projection.
    """
    frames = []
    for table, layout in layouts:
        raw = read_table(spark, tables_dir, table, layout)
        frames.append(raw.selectExpr(*typed_exprs(typed, layout), *extra))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def with_year(service: Service, layout: StructType, raw: DataFrame) -> DataFrame:
    """Typed rows of one physical layout, with ``year`` = pickup year."""
    return raw.selectExpr(*typed_exprs(service.typed, layout), f"CAST(year(`{service.pickup}`) AS INT) AS year")


def read_service(spark: SparkSession, tables_dir: str, service: Service,
                 tables: tuple[str, ...] | None = None) -> DataFrame:
    """All raw rows of a service, typed, with ``year`` = pickup year.

    ``tables`` narrows the read to some of the service's tables (for example
    only ``yellow_trips`` for the recent yellow files).
    """
    layouts = service.layouts if tables is None else tuple(
        (t, s) for t, s in service.layouts if t in tables)
    year = f"CAST(year(`{service.pickup}`) AS INT) AS year"
    return read_layouts(spark, tables_dir, layouts, service.typed, extra=(year,))


def read_yellow_recent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The recent yellow files only (``yellow_trips``), typed, with ``year``."""
    return read_service(spark, tables_dir, YELLOW, tables=("yellow_trips",))
