"""End-to-end CLI tests, from request ingestion to the daily report."""

import json
import shutil
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tests.comparing import assert_rows, list_data_files, collect_tuples
from tests.samples import (
    at,
    document,
    make_dataframe,
    make_record,
    make_request,
    result,
    topic,
    make_upload,
)
from tripflow.cli import main
from tripflow.plans.revenue import revenue_last_day
from tripflow.schemas import UPLOAD_ID
from tripflow.sources import stores
from tripflow.streaming import live_clusters, live_totals


@pytest.fixture
def run(spark, tmp_path, empty):
    """Write sample inputs and return a CLI runner that expands ``@name`` to a path under ``tmp_path``."""
    # Synthetic test data with one intentionally quoted price and one truncated JSON object.
    requests = [
        make_request(),
        make_request(confort="hight"),
        make_request(prix_base_per_km="2"),
    ]
    for name, values in (("source", requests), ("priced", [result(1.0), result(2.0)])):
        records = [
            make_record(day, value, at(days=day)) for day, value in enumerate(values)
        ]
        topic(spark, records).write.parquet(str(tmp_path / name))
    (tmp_path / "objects").mkdir()
    for upload_id, body in enumerate([document(), document(time=at(days=1)), "{"]):
        (tmp_path / "objects" / f"{upload_id}.json").write_text(
            make_upload(upload_id, body)["body"]
        )
    (tmp_path / "centers").write_bytes(
        Path(empty, "cluster_centers.parquet").read_bytes()
    )
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


@pytest.fixture
def saved(spark, tmp_path):
    return lambda name, *columns: spark.read.parquet(str(tmp_path / name)).select(
        *columns
    )


def test_pipeline_builds_daily_report_from_requests(run, saved):
    run("price --requests @source --results @result --quarantine @rejects")
    run("recover --quarantine @rejects --results @result --recovered @mended")
    run(
        "land --results @result --output-dir @stores --message-time --checkpoint @progress"
    )
    run("segment --archive @stores/archive --lines --output-dir @old --k 1")
    run(
        "segment --archive @stores/archive --lines --output-dir @again --model @old/segment_model"
    )
    run(
        "report --archive @stores/archive --lines --hourly @again/segment_revenue --save @report"
    )
    assert_rows(saved("report", "*"), [(at(days=2), "standard", 1, 27.07)])


def test_chain_and_rebuild_start_from_raw_requests(spark, run, saved, tmp_path):
    run(
        "chain --requests @source --results @result --quarantine @rejects"
        " --output-dir @stores --checkpoint @progress"
    )
    assert (
        stores.TripStores.under(spark, str(tmp_path / "stores"))
        .warehouse.read()
        .count()
        == 2
    )
    run(
        "rebuild --requests @source --centers @centers --output-dir @rebuilt --save @report"
    )
    assert_rows(saved("report", "*"), [(at(days=1), "hight", 1, 1, 54.14)])


def test_queries_and_views_read_chain_output(spark, run, saved, tmp_path):
    run(
        "chain --requests @source --results @result --quarantine @rejects"
        " --output-dir @stores --checkpoint @progress --destination @bulk"
    )
    assert spark.read.text(str(tmp_path / "bulk")).count() == 4
    for query in (
        "revenue_by_comfort",
        "trip_grid",
        "kmeans_train",
        "archive_warehouse_reconcile",
    ):
        run(f"query {query} --data-dir @stores --save @{query}")
    expected_revenue = [("standard", 27.07), ("hight", 54.14)]
    assert_rows(saved("revenue_by_comfort", "confort", "revenue_eur"), expected_revenue)
    assert_rows(saved("trip_grid", "*"), [(46 * 128, 0, 2, 81.21)])
    assert_rows(saved("kmeans_train", "*"), [(0, 1, 0.0), (1, 2, 0.0)])
    assert_rows(saved("archive_warehouse_reconcile", "*"), [])
    run("publish-view --table @stores/warehouse --kind warehouse --view landed")
    assert_rows(spark.sql("SELECT confort, travel_cost FROM landed"), expected_revenue)


def test_takeover_resumes_from_committed_offsets_and_outputs_both_panels(
    spark, run, saved, tmp_path
):
    committed_offset = {"group_name": "pricing", "msg_partition": 0, "next_offset": 1}
    make_dataframe(spark, "consumer_offsets", [committed_offset]).write.parquet(
        str(tmp_path / "commits")
    )
    run(
        "take-over --requests @source --group pricing --commits @commits"
        " --output-dir @stores --checkpoint @progress --save @panels"
    )
    expected_panels = [
        ("comfort", "hight", None, None, 1, 54.14),
        ("map", None, 46 * 128, 0, 1, 54.14),
    ]
    assert_rows(saved("panels", "*"), expected_panels)


def test_report_reads_only_latest_partition_of_both_tables(run, saved, tmp_path):
    for _ in range(2):
        run("segment-requests --requests @source --output-dir @all --k 1")
    run("unused-files --table @all/segment_revenue --kind revenue --save @unused")
    assert saved("unused", "path").count() == 2
    for file in list_data_files(tmp_path / "all"):
        if "2025-03-08" in str(file):
            file.write_text("corrupted on purpose, so that reading it would fail")
    run(
        "report --archive @all/archive --lines --hourly @all/segment_revenue --save @report"
    )
    assert_rows(saved("report", "*"), [(at(days=1), "hight", 1, 54.14)])


def test_segment_appends_days_with_reused_model_and_overwrites_with_new_model(
    spark, run, tmp_path
):
    hourly_table = stores.revenue_table(
        spark, str(tmp_path / "out" / "segment_revenue")
    )
    run("segment --archive @objects/0.json --output-dir @out")
    run(
        "segment --archive @objects/1.json --output-dir @out --model @out/segment_model"
    )
    assert_rows(hourly_table.read().select("window_start"), [(at(),), (at(days=1),)])
    (tmp_path / "other.json").write_text(
        make_upload(9, document(time=at(hours=50)))["body"]
    )
    run("segment --archive @other.json --output-dir @out")
    assert_rows(hourly_table.read().select("window_start"), [(at(hours=50),)])


def test_prices_requests_from_consumer_group_and_files(run, saved, tmp_path):
    run(
        "price-group --requests @source --results @result --quarantine @rejects"
        " --offsets @offsets --group pricing --save @progress"
    )
    assert_rows(saved("progress", "records", "priced", "next_offset"), [(3, 2, 3)])
    (tmp_path / "initial.json").write_text(json.dumps(make_request()))
    run("price-files --files @initial.json --loaded @loaded --quarantine @bad_lines")
    assert_rows(saved("loaded", "travel_cost"), [(27.07,)])


def test_retried_request_is_priced_once(spark, run, saved, tmp_path):
    topic(spark, [make_record(77, make_request())]).write.mode("append").parquet(
        str(tmp_path / "source")
    )
    run("drop-retries --topic @source --log @unique --checkpoint @progress")
    run("price --requests @unique --results @result --quarantine @rejects")
    assert_rows(saved("result", "msg_time"), [(at(),), (at(days=1),)])


def test_jobs_process_json_archive_directory(spark, run, saved, tmp_path):
    run(
        "load-archive --archive @objects --warehouse @rides --quarantine @aside --checkpoint @seen"
    )
    shutil.copytree(tmp_path / "objects", tmp_path / "moved" / "copy")
    run("load-archive --archive @moved/copy --warehouse @rides --quarantine @aside")
    assert (
        stores.warehouse_table(spark, str(tmp_path / "rides"), UPLOAD_ID).read().count()
        == 2
    )
    run(
        "compact --archive @objects --compacted @packed --quarantine @aside --save @manifest"
    )
    assert_rows(saved("manifest", "documents"), [(1,), (1,)])
    assert_rows(saved("aside", "body"), [("{",)])
    run(
        "track-centers --archive @objects --centers @centers --history @days --checkpoint @tracked"
    )
    history_df = live_clusters.center_history(spark, str(tmp_path / "days")).read()
    assert_rows(history_df.filter("cluster_id = 1").select("trips"), [(1,), (2,)])


def test_jobs_process_result_topic(spark, run, saved, tmp_path):
    input_args = "--results @priced --centers @centers"
    run(f"close-hours {input_args} --hourly @hours --checkpoint @hours_progress")
    hourly_df = stores.revenue_table(spark, str(tmp_path / "hours")).read()
    assert_rows(hourly_df.select("window_start", "revenue_eur"), [(at(), 1.0)])
    run(
        f"tag {input_args} --tagged @tagged --quarantine @rejects --checkpoint @tag_progress"
    )
    tagged_table = live_clusters.tagged_trips_table(spark, str(tmp_path / "tagged"))
    assert_rows(tagged_table.read().select("cluster_id"), [(1,), (1,)])
    run(
        "deliver --results @priced --destination @bulk --receipts @receipts --quarantine @rejects"
    )
    assert spark.read.text(str(tmp_path / "bulk")).count() == 4
    run(
        f"dashboard --requests @source {input_args} --output-dir @live --checkpoint @live_progress"
    )
    totals = live_totals.comfort_totals(
        spark, str(tmp_path / "live" / "comfort_revenue")
    )
    assert_rows(totals.table.read().select("trips", "revenue_eur"), [(2, 3.0)])

    run(
        f"close-hours {input_args} --hourly @on_time --corrections @late --checkpoint @late_progress"
    )
    for i, hourly_path in enumerate(["hours", "on_time", "live/hourly_revenue"]):
        run(
            f"report --archive @objects/0.json --hourly @{hourly_path} --save @report{i}"
        )
        assert_rows(saved(f"report{i}", "*"), [(at(), "standard", 1, 1.0)])


def test_query_accepts_parameters_as_cli_options(spark, awkward, capsys):
    main(
        [
            "query",
            "ride_search",
            "--data-dir",
            awkward,
            "--fragment",
            "velma",
            "--shown",
            "1",
        ]
    )
    stdout = capsys.readouterr().out
    assert "total_hits" in stdout and "velma" in stdout.lower()


def test_sql_command_reproduces_daily_report(spark, generated, saved, tmp_path):
    statement = """
        SELECT window_start, confort, cluster_id, sum(nanvl(revenue_eur, NULL)) AS revenue_eur
        FROM revenue_postings
        WHERE unix_seconds(window_start) DIV 86400
            = (SELECT unix_seconds(max(agent_timestamp)) DIV 86400 FROM archived_rides)
        GROUP BY ALL"""
    main(
        [
            "sql",
            "--data-dir",
            generated,
            "--statement",
            statement,
            "--save",
            f"{tmp_path}/day",
        ]
    )
    assert_rows(saved("day", "*"), collect_tuples(revenue_last_day(spark, generated)))


@pytest.mark.parametrize("mode", ["", "--checkpoint @progress"])
def test_missing_source_path_raises_and_is_not_created(run, tmp_path, mode):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        run(f"price --requests @typo --results @result --quarantine @rejects {mode}")
    assert not (tmp_path / "typo").exists()


def test_max_intake_requires_checkpoint(run):
    with pytest.raises(ValueError, match="checkpoint"):
        run("land --results @priced --output-dir @stores --max-intake 1")
