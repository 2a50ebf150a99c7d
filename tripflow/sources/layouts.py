"""Table storage layouts: schema, key, partitioning and file format."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from tripflow.functions.json_text import to_json_text
from tripflow.functions.times import (
    HOUR_SECONDS,
    SECOND_MICROS,
    parse_timestamp,
    period_number,
    stamp_text,
    utc_day,
)
from tripflow.schemas import DATE, LONG, RECORD_ID, RECORD_KEY, TEXT, TIME, struct

OFFSETS_PER_SEGMENT = 2**22
_TIMESTAMP_TYPE_SETTING = "spark.sql.parquet.outputTimestampType"


@dataclass(frozen=True)
class PartitionSpec:
    """A derived partition column. Set ``small`` if partitions are expected to hold few rows."""

    name: str
    data_type: DataType
    value: Callable[[], Column]
    small: bool = False


def by_day(timestamp_col: str, partition_col: str = "trip_date") -> PartitionSpec:
    """Partition by the UTC date of a timestamp column."""
    return PartitionSpec(partition_col, DATE, lambda: utc_day(timestamp_col))


def partition_by_hour(
    timestamp_col: str, partition_col: str, small: bool = False
) -> PartitionSpec:
    """Partition by the hour of a timestamp column, expressed as hours since the epoch."""
    return PartitionSpec(
        partition_col, LONG, lambda: period_number(timestamp_col, HOUR_SECONDS), small
    )


def _segment_column() -> Column:
    segment_index = F.floor(F.col("msg_offset") / OFFSETS_PER_SEGMENT)
    return F.concat_ws("_", F.col("msg_partition"), segment_index)


# Partition by offset range within each topic partition. Offsets increase in arrival order,
# so a batch touches only the newest segments, even if its records are late in event time.
PARTITION_BY_SEGMENT = PartitionSpec("segment", TEXT, _segment_column)


@dataclass(frozen=True)
class SortSpec:
    """The file sort column, mapped to integers and bucketed into ranges of width ``stretch``.

    The column must be non-null and equal for all rows with the same key. Key lookups can then
    scan only the ranges that may contain those keys.
    """

    column: str
    stretch: int
    to_number: Callable[[str], Column] = F.col
    from_number: Callable[[Column], Column] = F.lit

    def between(self, low: int, high: int) -> Column:
        """Return a range filter on the stored column that supports Parquet predicate pushdown."""
        return F.col(self.column).between(
            *(self.from_number(F.lit(bound)) for bound in (low, high))
        )


def sort_by_time(timestamp_col: str) -> SortSpec:
    """Sort files by a timestamp column, using one-minute ranges for lookups."""
    return SortSpec(
        timestamp_col, 60 * SECOND_MICROS, F.unix_micros, F.timestamp_micros
    )


SORT_BY_OFFSET = SortSpec("msg_offset", 2**16)


def parquet_options(schema: StructType) -> dict[str, str]:
    """Return writer options that halve the on-disk size of trips and write them a third faster.

    Coordinates, amounts and timestamps have high cardinality, so only string columns use
    dictionary encoding.
    """
    dictionary_key = "parquet.enable.dictionary"
    column_options = {
        f"{dictionary_key}#{field.name}": "true"
        for field in schema
        if field.dataType == TEXT
    }
    return {"compression": "zstd", dictionary_key: "false", **column_options}


@dataclass(frozen=True)
class ParquetLayout:
    """Storage layout for a Parquet table."""

    schema: StructType
    key: Sequence[str]
    split: PartitionSpec | None = None
    order: SortSpec | None = None

    @property
    def folder_columns(self) -> dict[str, DataType]:
        """The partition column and its type, or an empty dict if the table is unpartitioned."""
        return {self.split.name: self.split.data_type} if self.split else {}

    @property
    def full_schema(self) -> StructType:
        """The read schema, including the partition column."""
        return struct(self.schema, self.folder_columns)

    def load(self, reader: DataFrameReader, paths: Sequence[str]) -> DataFrame:
        """Read the given directories."""
        return (
            reader.schema(self.full_schema)
            .parquet(*paths)
            .select(*self.full_schema.names)
        )

    def writer(self, df: DataFrame, shuffle: bool = True) -> DataFrameWriter:
        """Return a writer that outputs ``df`` as a small number of large files.

        Disable ``shuffle`` if each task already holds only a few table partitions, for example
        when the rows come from another table with the same partitioning.
        """
        # Unlike the default INT96, this type has statistics, so time filters skip row groups.
        df.sparkSession.conf.set(_TIMESTAMP_TYPE_SETTING, "TIMESTAMP_MICROS")
        writer = self._arranged(df, shuffle, *self.schema.names)
        return writer.format("parquet").options(**parquet_options(self.schema))

    def _arranged(
        self, df: DataFrame, shuffle: bool, *columns: Column | str
    ) -> DataFrameWriter:
        partition_exprs = (
            [self.split.value().alias(self.split.name)] if self.split else []
        )
        df = df.select(*columns, *partition_exprs)
        partition_cols = list(self.folder_columns)
        if shuffle and self.split and self.split.small:
            # Opening files dominates here, and rebalance would coalesce that work into one task.
            df = df.repartition(
                df.sparkSession.sparkContext.defaultParallelism, *partition_cols
            )
        elif shuffle:
            # Unlike repartition, rebalance splits a skewed partition across multiple tasks.
            df = df.hint("rebalance", *partition_cols)
        if self.order:
            df = df.sortWithinPartitions(*partition_cols, self.order.column)
        return df.write.partitionBy(*partition_cols)


def record_layout(*schemas: StructType, **fields: DataType) -> ParquetLayout:
    """Build a layout with the given columns, keyed by topic partition and offset."""
    return ParquetLayout(
        struct(RECORD_ID, *schemas, **fields),
        RECORD_KEY,
        PARTITION_BY_SEGMENT,
        SORT_BY_OFFSET,
    )


class JsonLinesLayout(ParquetLayout):
    """JSON Lines layout with explicit nulls, unquoted NaN and timestamps in the document format.

    If the input has a pre-serialized ``json_line`` column, it is written as is.
    """

    def _times(self) -> list[str]:
        return [field.name for field in self.schema if field.dataType == TIME]

    def load(self, reader: DataFrameReader, paths: Sequence[str]) -> DataFrame:
        field_types = {field.name: field.dataType for field in self.full_schema}
        raw_df = reader.schema(
            struct(field_types | dict.fromkeys(self._times(), TEXT))
        ).json(list(paths))
        parsed_timestamps = {name: parse_timestamp(name) for name in self._times()}
        return raw_df.withColumns(parsed_timestamps).select(*field_types)

    def json_line(self) -> Column:
        """Return an expression that serializes a row of this table to JSON."""
        timestamp_cols = self._times()
        fields = [
            stamp_text(c).alias(c) if c in timestamp_cols else F.col(c)
            for c in self.schema.names
        ]
        return to_json_text(F.struct(*fields), self.schema).alias("json_line")

    def writer(self, df: DataFrame, shuffle: bool = True) -> DataFrameWriter:
        json_col = "json_line" if "json_line" in df.columns else self.json_line()
        return self._arranged(df, shuffle, json_col).format("text")
