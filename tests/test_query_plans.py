"""Tests for the physical plan properties that determine whether a job scales to large data."""

from __future__ import annotations

import io
import re
import threading
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrameWriter

from kerbline import catalog
from kerbline.plans.rides.counts import stream_running_counts
from kerbline.settings import BROADCAST_ROWS, SLICE_ROWS
from kerbline.sources.tables import RIDE_EVENTS
from kerbline.streaming.upserts import UpsertTable
from tests.inputs import start
from tests.support import get_sample_tables_dir, settings

# Reports that build a single lazily evaluated plan over the source tables.
LAZY_REPORTS = """
    approx_arrival_delay_quantiles approx_frequent_tags bike_relocations busiest_bike_itinerary
    busy_zones car_daily_fuel
    car_style_profile driver_daily_earnings event_grid_locations hourly_top_driver language_trends
    lateness_by_source_partition nearest_free_taxis origin_destination_flows ride_measures
    rides_in_progress route_cell_traffic route_cells running_driver_counts station_daily_flows
    taxi_idle_gaps trades_asof_backfill trailing_arrivals_all_cells travel_time_backtest
""".split()


@pytest.fixture
def plan_of(spark, capsys):
    def explain_report(report_name: str) -> str:
        with settings(spark, {"spark.sql.maxMetadataStringLength": 2000}):
            catalog.reports()[report_name](
                spark, get_sample_tables_dir("sf0.001")
            ).explain()
        return capsys.readouterr().out

    return explain_report


@pytest.fixture
def written_plans(monkeypatch) -> dict[str, str]:
    """Capture the physical plan of each Parquet or text write, keyed by output directory name."""
    plans, explain_lock = {}, threading.Lock()

    def with_plan_capture(original_write):
        def wrapper(writer, path, *args):
            with explain_lock, redirect_stdout(io.StringIO()) as plan_buffer:
                writer._df.explain()
            plans[path.rpartition("/")[2]] = plan_buffer.getvalue()
            original_write(writer, path, *args)

        return wrapper

    for method_name in ("parquet", "text"):
        monkeypatch.setattr(
            DataFrameWriter,
            method_name,
            with_plan_capture(getattr(DataFrameWriter, method_name)),
        )
    return plans


@pytest.mark.parametrize("name", LAZY_REPORTS)
def test_plan_has_no_nested_loop_joins_or_python_udfs(spark, plan_of, name):
    with settings(spark, {SLICE_ROWS.key: 10}):
        assert not re.findall(
            "CartesianProduct|NestedLoop|Python|Pandas", plan_of(name)
        )


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("rides_in_progress")
    assert re.search(r"PushedFilters: \[[^\]]*is_start", plan)
    assert "taxi_id" not in plan and "start_lon" not in plan


def test_asof_join_uses_one_shuffle_and_no_join_operator(plan_of):
    plan = plan_of("trades_asof_backfill")
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_route_cells_uses_one_scan_and_no_join(plan_of):
    plan = plan_of("route_cells")
    assert plan.count("FileScan") == 1 and "Join" not in plan


@pytest.mark.parametrize(
    ("name", "reuse"),
    [
        ("posts_to_parquet", "InMemoryTableScan"),
        ("car_files_ingest", "InMemoryTableScan"),
        ("convert_raw_trips", "ExistingRDD"),
    ],
)
def test_table_and_quarantine_writes_reuse_parsed_input(
    spark, written_plans, name, reuse
):
    catalog.reports()[name](spark, get_sample_tables_dir("sf0.001"))
    output_plans = [
        written_plans[dir_name]
        for dir_name in ("posts", "table", "lines", "quarantine")
        if dir_name in written_plans
    ]
    assert len(output_plans) == 2
    assert all(
        reuse in plan and not re.search(r"from_xml|split\(", plan.split(reuse)[0])
        for plan in output_plans
    )


def test_upsert_copies_unchanged_rows_without_shuffle(spark, written_plans, tmp_path):
    table = UpsertTable(str(tmp_path), ["id"])
    table.replace(spark.range(100))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        table.replace(spark.range(1))
    plan = [*written_plans.values()][-1]
    assert (
        re.search("BroadcastHashJoin .*LeftAnti", plan)
        and plan.count("- Exchange") == 1
    )


def test_streaming_step_reads_micro_batch_from_cache(written_plans, pipeline):
    pipeline(stream_running_counts, RIDE_EVENTS).deliver([start(1, 0)])
    assert "InMemoryTableScan" in written_plans["held"]


def test_each_post_is_parsed_once(plan_of):
    assert plan_of("language_trends").count("from_xml") == 1


def test_join_side_above_row_threshold_is_not_broadcast(spark, plan_of):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert "Broadcast" in plan_of("nearest_free_taxis")
        with settings(spark, {BROADCAST_ROWS.key: 100}):
            assert "Broadcast" not in plan_of("nearest_free_taxis")
