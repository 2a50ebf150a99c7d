"""Tests for physical plan properties that query results on small tables cannot verify."""

import re

import pyarrow.parquet as pq
import pytest

from tests.comparing import list_data_files
from tests.samples import at, make_record, topic
from tripflow.operators.decoding import archived_trips
from tripflow.operators.pricing import pricing_outcomes
from tripflow.operators.recency import get_latest_uploads
from tripflow.operators.topic_health import content_id
from tripflow.plans import clustering, dashboard, maps, revenue, topics, warehouse
from tripflow.sources.inputs import read_table_repartitioned, read_table
from tripflow.streaming.ingestion import deduplicated_messages_table


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_pricing_avoids_python_udfs_and_shuffles_only_to_deduplicate(
    spark, generated, plan_of
):
    plan = plan_of(pricing_outcomes(read_table(spark, generated, "ride_requests")))
    assert count_shuffles(plan) == 1 and "Python" not in plan


@pytest.mark.parametrize("query", [clustering.assign_clusters, warehouse.fare_audit])
def test_row_level_queries_have_no_joins_or_shuffles(spark, generated, plan_of, query):
    plan = plan_of(query(spark, generated))
    assert count_shuffles(plan) == 0 and "Join" not in plan


def test_trip_grid_prunes_columns_and_pushes_down_filters(spark, generated, plan_of):
    plan = plan_of(maps.trip_grid(spark, generated))
    assert (
        "struct<travel_cost:double,client_location:struct<lat:double,lon:double>>"
        in plan
    )
    assert "GreaterThanOrEqual(client_location.lat,-90.0)" in plan
    assert count_shuffles(plan) == 1


def test_daily_report_pushes_down_date_filter(spark, generated, plan_of):
    assert "LessThan(window_start," in plan_of(
        revenue.revenue_last_day(spark, generated)
    )


def test_latest_day_probe_skips_bodies_of_older_uploads(spark, generated, plan_of):
    latest_uploads_df = get_latest_uploads(read_table(spark, generated, "ride_archive"))
    assert "GreaterThanOrEqual(uploaded_at," in plan_of(
        archived_trips(latest_uploads_df)
    )
    assert plan_of(revenue.latest_day(spark, generated)).count("body:string") == 1


def test_retry_deduplication_pushes_down_batch_time_range(spark, tmp_path, plan_of):
    dedup_log = deduplicated_messages_table(spark, str(tmp_path / "log"))
    records = [make_record(n, "{}", at(minutes=-n)) for n in range(1, 600)]
    dedup_log.append(topic(spark, records).withColumn("content_id", content_id()))
    [file] = list_data_files(tmp_path)
    assert pq.read_metadata(file).row_group(0).column(2).statistics.has_min_max
    candidates_df = dedup_log.around(topic(spark, [records[5], records[500]]))
    assert (
        "GreaterThanOrEqual(msg_time," in plan_of(candidates_df)
        and candidates_df.count() == 2
    )


@pytest.mark.parametrize(
    "query", [revenue.top_clients_and_drivers, maps.map_point_sample]
)
def test_top_n_applies_partial_limit_before_shuffle(spark, generated, plan_of, query):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(query(spark, generated)))


@pytest.mark.parametrize(
    "query",
    [
        maps.rides_near_centers,
        maps.trip_flows,
        topics.consumer_lag,
        topics.late_records,
        revenue.revenue_daily_trend,
        revenue.revenue_cube,
        dashboard.ride_histogram,
        dashboard.ride_search,
    ],
)
def test_reports_avoid_cartesian_and_nested_loop_joins(
    spark, generated, plan_of, query
):
    assert not re.search("Cartesian|NestedLoop", plan_of(query(spark, generated)))


def test_only_single_file_input_is_repartitioned_before_parsing(
    spark, awkward, tmp_path, plan_of
):
    topic(spark, []).write.parquet(str(tmp_path / "ride_requests.parquet"))
    assert (
        count_shuffles(
            plan_of(read_table_repartitioned(spark, str(tmp_path), "ride_requests"))
        )
        == 0
    )
    if spark.sparkContext.defaultParallelism > 1:
        assert (
            count_shuffles(
                plan_of(read_table_repartitioned(spark, awkward, "ride_requests"))
            )
            == 1
        )
