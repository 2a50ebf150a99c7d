"""Group adjacent grid cells into regions using connected-component labelling.

The grid is partitioned into square tiles, whose size bounds the work per tile. Each tile's local
components (*fragments*) are computed in memory. Tiles include a one-cell halo, so a boundary cell
belongs to fragments on both sides; only these few edges need a distributed graph algorithm.
"""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.numbers import money_sum
from tripflow.operators.components import component_roots
from tripflow.operators.skew import with_group_totals
from tripflow.schemas import LONG, struct
from tripflow.workspace import materialize

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TILE_CELLS = 512
# A cell ID is cell_lat * ROW_STRIDE + cell_lon, so IDs sort in row-major order.
ROW_STRIDE = 2**32
_FORWARD_NEIGHBOUR_OFFSETS = (1, ROW_STRIDE - 1, ROW_STRIDE, ROW_STRIDE + 1)


def label_connected_components(cell_ids: np.ndarray) -> np.ndarray:
    """Label each cell with its component's minimum ID. ``cell_ids`` must be sorted ascending."""
    neighbour_ids = cell_ids[:, None] + np.array(_FORWARD_NEIGHBOUR_OFFSETS)
    indices = np.minimum(np.searchsorted(cell_ids, neighbour_ids), len(cell_ids) - 1)
    has_neighbour = cell_ids[indices] == neighbour_ids
    edges = np.stack([np.nonzero(has_neighbour)[0], indices[has_neighbour]])

    parent = np.arange(len(cell_ids))
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    return cell_ids[parent]


def _label_tile(tile: pd.DataFrame) -> pd.DataFrame:
    tile = tile.sort_values("cell_id")
    return tile.assign(fragment=label_connected_components(tile["cell_id"].to_numpy()))


def _label_tile_fragments(cells: DataFrame, tile_cells: int) -> DataFrame:
    """Return a row with each cell's fragment in its ``home`` tile and every tile it borders."""

    def tile_index(axis: str, offset: int = 0) -> Column:
        return F.floor((F.col(f"cell_{axis}") + offset) / tile_cells)

    tiled = cells.withColumn(
        "cell_id", F.col("cell_lat") * ROW_STRIDE + F.col("cell_lon")
    )
    for axis in ("lat", "lon"):
        indices = F.array_distinct(
            F.array(*(tile_index(axis, offset) for offset in (-1, 0, 1)))
        )
        tiled = tiled.withColumn(f"tile_{axis}", F.explode(indices))
    is_home = (F.col("tile_lat") == tile_index("lat")) & (
        F.col("tile_lon") == tile_index("lon")
    )
    tiled = tiled.withColumn("home", is_home)
    tiles = tiled.groupBy("tile_lat", "tile_lon")
    return tiles.applyInPandas(_label_tile, struct(tiled.schema, fragment=LONG))


def with_regions(cells: DataFrame, tile_cells: int = TILE_CELLS) -> DataFrame:
    """Add the region's first cell, cell count and revenue to each cell from ``grid_totals``.

    Cells are adjacent if they share an edge or a corner. Regions do not wrap at the antimeridian.
    """
    labelled = materialize(_label_tile_fragments(cells, tile_cells))
    boundary_edges = (
        labelled.groupBy("cell_id")
        .agg(F.collect_set("fragment").alias("fragments"))
        .select(
            F.explode("fragments").alias("one"),
            F.array_min("fragments").alias("another"),
        )
    )
    roots = component_roots(boundary_edges).withColumnRenamed("node", "fragment")

    home_cells = labelled.where("home")
    fragments = (
        home_cells.groupBy("fragment")
        .agg(
            F.min(F.struct("cell_lat", "cell_lon")).alias("first_cell"),
            F.count("*").alias("cells"),
            money_sum("revenue_eur").alias("earned"),
        )
        .join(roots, "fragment", "left")
        .withColumn("region", F.coalesce("root", "fragment"))
    )
    region_aggs = {
        "region_cell": (F.min, F.col("first_cell")),
        "region_cells": (F.sum, F.col("cells")),
        "region_revenue_eur": (F.sum, F.col("earned")),
    }
    regions = with_group_totals(fragments, "region", region_aggs, spread_by="fragment")
    return home_cells.join(regions, "fragment").select(
        "cell_lat",
        "cell_lon",
        "trips",
        F.col("region_cell.cell_lat").alias("region_lat"),
        F.col("region_cell.cell_lon").alias("region_lon"),
        "region_cells",
        "region_revenue_eur",
    )
