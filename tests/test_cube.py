"""Tests that the dashboard's revenue cube bounds the workload per task."""

from tests.comparing import assert_matches_sql, read_input_rows
from tests.stages import stages_run
from tripflow.plans import revenue, revenue_sql


def test_distinct_client_count_parallelism_scales_with_trip_count(
    spark, awkward, monkeypatch
):
    monkeypatch.setattr(
        "tripflow.operators.revenue.CUBE_TRIPS_PER_TASK", 2, raising=False
    )
    with stages_run(spark) as stages:
        cube = revenue.revenue_cube(spark, awkward).toArrow()
    max_tasks = max(stage.numCompleteTasks() for stage in stages)
    assert 2 * max_tasks >= len(read_input_rows(awkward, "rides"))
    assert_matches_sql(cube, revenue_sql.REVENUE_CUBE, awkward)
