"""Physical plans: pushed filters, pruned columns, broadcast dimensions, no Python in batch plans."""

from hackney.operators.spatial import shape_cells
from hackney.plans import audit, cleaning, demand, enrichment, geography, yellow_analytics
from hackney.sources.trips import YELLOW


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_year_filter_reaches_the_scan(spark, small):
    plan = _plan(cleaning.cleaned(spark, small, YELLOW))
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line]
    assert len(scans) == 2
    assert all("GreaterThanOrEqual(tpep_pickup_datetime" in s for s in scans)


def test_projection_is_pruned(spark, small):
    plan = _plan(yellow_analytics.mean_distance(spark, small))
    assert "ReadSchema: struct<trip_distance:double>" in plan
    plan = _plan(enrichment.top_borough_pairs(spark, small))
    assert "ReadSchema: struct<PULocationID:int,DOLocationID:int>" in plan


def test_trip_side_joins_are_broadcast(spark, small):
    plan = _plan(enrichment.enriched_yellow(spark, small))
    trip_scan = next(i for i, line in enumerate(plan.split("\n")) if "yellow_trips.parquet" in line)
    above = plan.split("\n")[:trip_scan]
    assert any("BroadcastHashJoin" in line for line in above)
    assert not any("Exchange hashpartitioning" in line and "PULocationID" in line for line in above)


def test_top_k_limits_before_shuffle(spark, small):
    plan = _plan(demand.top_routes(spark, small))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_batch_plans_have_no_python(spark, small):
    for df in (demand.market_share_by_month(spark, small), enrichment.enriched_yellow(spark, small),
               demand.zone_flow_balance(spark, small)):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan


def test_stray_year_filter_reaches_every_scan(spark, small):
    scans = [line for line in _plan(audit.out_of_range_years(spark, small)).split("\n") if "FileScan parquet" in line]
    assert len(scans) == 5 and not any("PushedFilters: []" in s for s in scans)


def test_cell_table_holds_no_outlines(spark, small):
    cells = shape_cells(geography.zone_outlines(spark, small), "OBJECTID")
    assert cells.columns == ["OBJECTID", "_bbox", "_cell_x", "_cell_y"]
