"""Catalog views that expose the current snapshot of a versioned table to SQL queries."""

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tripflow.sources.files import FileSystemDirectory


def replace_view(
    spark: SparkSession,
    name: str,
    base_path: str,
    subdirs: Sequence[str],
    schema: StructType,
) -> None:
    """Atomically create or replace a view over the Parquet ``subdirs`` of ``base_path``."""
    base_path = FileSystemDirectory(spark, base_path).qualified_path()
    pattern = (
        f"{base_path}/{{{','.join(path.rstrip('/') for path in subdirs)}}}".replace(
            "`", "``"
        )
    )
    source = (
        f"FROM parquet.`{pattern}` WITH (basePath = {base_path!r})"
        if subdirs
        else "LIMIT 0"
    )
    columns = (
        f"CAST({field.name if subdirs else 'NULL'} AS {field.dataType.simpleString()}) {field.name}"
        for field in schema
    )
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {', '.join(columns)} {source}")
