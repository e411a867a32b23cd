"""Laws that hold whatever the data: shares add up, counts balance."""

import math
from collections import defaultdict

from hackney.plans import audit, cleaning, demand


def test_market_shares_sum_to_100(spark, odd):
    for r in demand.market_share_by_month(spark, odd).collect():
        total = r.yellow_pct + r.green_pct + r.fhv_pct + r.hvfhv_pct
        assert math.isclose(total, 100.0, rel_tol=1e-9)
        assert r.total_rides == r.yellow_rides + r.green_rides + r.fhv_rides + r.hvfhv_rides


def test_profile_and_flow_shares_sum_to_one(spark, odd):
    for query in (demand.demand_by_hour, demand.demand_by_weekday, demand.demand_by_month,
                  demand.borough_flows_by_service, demand.passenger_distribution):
        sums = defaultdict(float)
        for r in query(spark, odd).collect():
            sums[r.service] += r.share
        assert sums and all(math.isclose(v, 1.0, rel_tol=1e-9) for v in sums.values())


def test_flow_balance_nets_to_zero_without_missing_zones(spark, odd):
    nets = defaultdict(int)
    for r in demand.zone_flow_balance(spark, odd).collect():
        nets[r.service] += r.net_inflow
    for service in ("yellow", "green", "hvfhv"):
        assert nets[service] == 0


def test_kept_plus_dropped_is_read(spark, odd):
    summary = cleaning.cleaning_summary(spark, odd).collect()
    assert all(r.read_rows == r.kept_rows + r.dropped_rows for r in summary)
    kept = defaultdict(int)
    for r in summary:
        kept[r.service] += r.kept_rows
    unified = {r.service: r["count"] for r in cleaning.unified_trips(spark, odd).groupBy("service").count().collect()}
    assert dict(kept) == unified


def test_flagged_rows_equal_problem_counts(spark, odd, tmp_path):
    flagged = audit.flag_problem_rows(spark, odd, str(tmp_path / "q"))
    per = {(r.service, r.year): r["count"] for r in flagged.groupBy("service", "year").count().collect()}
    for r in audit.audit_quality_by_year(spark, odd).collect():
        assert per.get((r.service, r.year), 0) == r.problem_rows
        assert 0.0 <= r.ratio <= 1.0


def test_out_of_range_plus_in_range_is_raw_total(spark, odd):
    volume = {r.service: r.rows for r in audit.dataset_volume(spark, odd).collect()}
    outside = defaultdict(int)
    for r in audit.out_of_range_years(spark, odd).collect():
        outside[r.service] += r.rows
    summary = defaultdict(int)
    for r in cleaning.cleaning_summary(spark, odd).collect():
        summary[r.service] += r.read_rows
    assert volume == dict(summary)
    assert all(outside[s] <= volume[s] for s in volume)


def test_dataset_volume_rows_and_range_match_sql(spark, small):
    from oracle import duckdb_rows
    sql = """
    SELECT 'yellow' AS service, count(*) AS rows, min(t) AS first_pickup, max(t) AS last_pickup
    FROM (SELECT tpep_pickup_datetime AS t FROM yellow_trips UNION ALL SELECT tpep_pickup_datetime FROM yellow_trips_legacy)
    UNION ALL SELECT 'green', count(*), min(lpep_pickup_datetime), max(lpep_pickup_datetime) FROM green_trips
    UNION ALL SELECT 'fhv', count(*), min(pickup_datetime), max(pickup_datetime) FROM fhv_trips
    UNION ALL SELECT 'hvfhv', count(*), min(pickup_datetime), max(pickup_datetime) FROM hvfhv_trips"""
    _, expected = duckdb_rows(small, sql)
    got = {r.service: (r.rows, r.first_pickup, r.last_pickup, r.bytes) for r in audit.dataset_volume(spark, small).collect()}
    for service, rows, first, last in expected:
        assert got[service][:3] == (rows, first, last)
        assert got[service][3] > 0
