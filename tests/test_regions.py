"""Check connected regions of grid cells against a flood-fill reference implementation."""

import random

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows, collect_tuples
from tripflow.operators.components import component_roots
from tripflow.operators.regions import with_regions
from tripflow.plans import maps
from tripflow.schemas import DOUBLE, LONG, struct
from tripflow.workspace import create_small_dataframe

CELL_SCHEMA = struct(cell_lat=LONG, cell_lon=LONG, trips=LONG, revenue_eur=DOUBLE)


def flood_fill(rows: list[tuple]) -> list[tuple]:
    cells = {(lat, lon): totals for lat, lon, *totals in rows}
    unvisited, expected = set(cells), []
    while unvisited:
        region = [unvisited.pop()]
        for lat, lon in region:
            neighbors = {
                (lat + d_lat, lon + d_lon)
                for d_lat in (-1, 0, 1)
                for d_lon in (-1, 0, 1)
            }
            region += neighbors & unvisited
            unvisited -= neighbors
        revenues = [cells[cell][1] for cell in region if cells[cell][1] is not None]
        totals = (*min(region), len(region), sum(revenues) if revenues else None)
        expected += [(*cell, cells[cell][0], *totals) for cell in region]
    return expected


@pytest.mark.parametrize("tables", ["generated", "awkward", "empty"])
def test_hotspots_are_connected_components_of_busy_cells(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    busy_cells = collect_tuples(maps.trip_grid(spark, data_dir).filter("trips >= 3"))
    assert_rows(maps.hotspot_regions(spark, data_dir), flood_fill(busy_cells))


def test_regions_merge_across_tile_boundaries(spark):
    rng = random.Random(3)
    grid = ((lat, lon) for lat in range(-25, 25) for lon in range(-25, 25))
    rows = [
        (*cell, 3, rng.choice([1.25, None])) for cell in grid if rng.random() < 0.42
    ]
    assert_rows(
        with_regions(create_small_dataframe(spark, rows, CELL_SCHEMA), tile_cells=4),
        flood_fill(rows),
    )


def test_long_chain_forms_single_component(spark):
    edges_df = spark.range(300).select("id", (F.col("id") + 1).alias("next"))
    assert_rows(component_roots(edges_df), [(node, 0) for node in range(1, 301)])
