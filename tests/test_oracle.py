"""Each query equals an independent SQL statement run by DuckDB over the same files."""

import pytest

from hackney.plans import audit, borough_demand, cleaning, demand, geography, market, replay, weather, yellow_analytics as ya
from hackney.streaming import monthly
from oracle import assert_same_rows

CASES = [
    (ya.trip_profile, ya.TRIP_PROFILE_SQL),
    (ya.mean_distance, ya.MEAN_DISTANCE_SQL),
    (ya.tip_by_hour, ya.TIP_BY_HOUR_SQL),
    (ya.fare_by_hour, ya.FARE_BY_HOUR_SQL),
    (ya.distance_by_calendar_day, ya.DISTANCE_BY_CALENDAR_DAY_SQL),
    (cleaning.clean_yellow_trips, cleaning.CLEAN_YELLOW_TRIPS_SQL),
    (cleaning.clean_green_trips, cleaning.CLEAN_GREEN_TRIPS_SQL),
    (cleaning.clean_fhv_trips, cleaning.CLEAN_FHV_TRIPS_SQL),
    (cleaning.clean_hvfhv_trips, cleaning.CLEAN_HVFHV_TRIPS_SQL),
    (cleaning.unify_trip_services, cleaning.UNIFIED_TRIPS_SQL),
    (cleaning.cleaning_summary, cleaning.CLEANING_SUMMARY_SQL),
    (audit.audit_quality_by_year, audit.AUDIT_QUALITY_BY_YEAR_SQL),
    (audit.flag_problem_rows, audit.FLAG_PROBLEM_ROWS_SQL),
    (audit.quality_by_month_and_rule, audit.QUALITY_BY_MONTH_AND_RULE_SQL),
    (audit.out_of_range_years, audit.OUT_OF_RANGE_YEARS_SQL),
    (demand.rides_per_month, demand.RIDES_PER_MONTH_SQL),
    (demand.market_share_by_month, demand.MARKET_SHARE_BY_MONTH_SQL),
    (demand.daily_rides_by_service, demand.DAILY_RIDES_BY_SERVICE_SQL),
    (demand.demand_by_hour, demand.DEMAND_BY_HOUR_SQL),
    (demand.demand_by_weekday, demand.DEMAND_BY_WEEKDAY_SQL),
    (demand.demand_by_month, demand.DEMAND_BY_MONTH_SQL),
    (demand.top_pickup_zones, demand.TOP_PICKUP_ZONES_SQL),
    (demand.top_dropoff_zones, demand.TOP_DROPOFF_ZONES_SQL),
    (demand.top_routes, demand.TOP_ROUTES_SQL),
    (demand.passenger_distribution, demand.PASSENGER_DISTRIBUTION_SQL),
    (demand.zone_flow_balance, demand.ZONE_FLOW_BALANCE_SQL),
    (demand.borough_flows_by_service, demand.BOROUGH_FLOWS_BY_SERVICE_SQL),
    (demand.borough_travel_time_by_hour, demand.BOROUGH_TRAVEL_TIME_BY_HOUR_SQL),
    (demand.hourly_rides_with_weather, demand.HOURLY_RIDES_WITH_WEATHER_SQL),
    (weather.hourly_weather_table, weather.HOURLY_WEATHER_TABLE_SQL),
    (geography.parse_amenity_points, geography.PARSE_AMENITY_POINTS_SQL),
    (replay.combine_stream_source, replay.COMBINE_STREAM_SOURCE_SQL),
    (market.fhv_base_share_by_year, market.FHV_BASE_SHARE_BY_YEAR_SQL),
    (market.hvfhv_license_share_by_month, market.HVFHV_LICENSE_SHARE_BY_MONTH_SQL),
    (market.tip_rate_by_payment_type, market.TIP_RATE_BY_PAYMENT_TYPE_SQL),
    (market.airport_trip_share, market.AIRPORT_TRIP_SHARE_SQL),
    (market.wait_times_by_zone, market.WAIT_TIMES_BY_ZONE_SQL),
    (audit.repeated_trip_records, audit.REPEATED_TRIP_RECORDS_SQL),
    (borough_demand.unusual_demand_days, borough_demand.UNUSUAL_DEMAND_DAYS_SQL),
    (monthly.refresh_monthly_summary, monthly.MONTHLY_SUMMARY_SQL),
]


# Means rounded to 2 places may round either way when they sit on a
# rounding boundary (the engines sum in different orders).
ROUNDED = {ya.fare_by_hour, ya.distance_by_calendar_day}


def _tol(query):
    return 0.01 + 1e-9 if query in ROUNDED else 1e-6


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql_on_small_tables(spark, small, query, sql):
    assert_same_rows(query(spark, small), small, sql, rel=1e-6, abs_tol=_tol(query))


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql_on_odd_rows(spark, odd, query, sql):
    assert_same_rows(query(spark, odd), odd, sql, rel=1e-6, abs_tol=_tol(query))
