"""Persistence for cluster centers, feature scaling and segment models. Each save adds a version."""

from dataclasses import astuple

from pyspark.sql import Row, SparkSession
from pyspark.sql.types import ArrayType

from tripflow.functions.centers import Centers
from tripflow.operators.clusters import centers_to_dataframe
from tripflow.operators.segments import Scaling, SegmentModel
from tripflow.schemas import DOUBLE, LONG, TEXT, struct
from tripflow.sources.layouts import ParquetLayout
from tripflow.sources.stores import centers_table
from tripflow.sources.tables import VersionedTable
from tripflow.workspace import create_small_dataframe

_VECTOR_TYPE = ArrayType(DOUBLE)
_SCALING_LAYOUT = ParquetLayout(
    struct(
        features=ArrayType(TEXT),
        means=_VECTOR_TYPE,
        deviations=_VECTOR_TYPE,
        trips=LONG,
    ),
    key=[],
)
_MODEL_LAYOUT = ParquetLayout(
    struct(
        _SCALING_LAYOUT.schema, ids=ArrayType(LONG), centers=ArrayType(_VECTOR_TYPE)
    ),
    key=[],
)


def _save(
    spark: SparkSession,
    path: str,
    layout: ParquetLayout,
    scaling: Scaling,
    *extra_values: list,
) -> None:
    row = (*astuple(scaling), *extra_values)
    VersionedTable(spark, path, layout).replace_all(
        create_small_dataframe(spark, [row], layout.schema)
    )


def _load(spark: SparkSession, path: str, layout: ParquetLayout) -> tuple[Scaling, Row]:
    row = VersionedTable(spark, path, layout).read().first()
    if row is None:
        raise FileNotFoundError(f"nothing has been saved in {path}")
    return (
        Scaling(
            tuple(row.features), tuple(row.means), tuple(row.deviations), row.trips
        ),
        row,
    )


def save_centers(spark: SparkSession, path: str, centers: Centers) -> None:
    """Save four-coordinate cluster centers in the format that jobs expect."""
    centers_table(spark, path).replace_all(centers_to_dataframe(spark, centers))


def save_scaling(spark: SparkSession, path: str, scaling: Scaling) -> None:
    """Save scaling parameters so that later trips can be standardized the same way."""
    _save(spark, path, _SCALING_LAYOUT, scaling)


def load_scaling(spark: SparkSession, path: str) -> Scaling:
    """Load the latest scaling parameters saved in ``path``, alone or as part of a model."""
    return _load(spark, path, _SCALING_LAYOUT)[0]


def save_model(spark: SparkSession, path: str, model: SegmentModel) -> None:
    """Save a model's centers and scaling parameters in a single row to keep them consistent."""
    _save(
        spark,
        path,
        _MODEL_LAYOUT,
        model.scaling,
        list(model.centers),
        list(model.centers.values()),
    )


def load_model(spark: SparkSession, path: str) -> SegmentModel:
    """Load the latest model saved in ``path``."""
    scaling, row = _load(spark, path, _MODEL_LAYOUT)
    return SegmentModel(scaling, dict(zip(row.ids, map(tuple, row.centers))))
