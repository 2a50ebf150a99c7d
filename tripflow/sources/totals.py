"""Incremental aggregates that count each topic record exactly once, even if late or redelivered."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripflow.sources.layouts import ParquetLayout, record_layout
from tripflow.sources.tables import FOLLOWED_UP_TO, VersionedTable
from tripflow.workspace import cached


@dataclass(frozen=True)
class AggregationSpec:
    """The schemas and functions that define an incremental aggregation."""

    entry: StructType  # schema of the ledger entry stored for each record
    layout: ParquetLayout  # layout of the totals table
    partials: Callable[[DataFrame], DataFrame]  # converts entries to partial aggregates
    merge: Mapping[
        str, Callable[[str], Column]
    ]  # per-column function that merges partials by key


class RunningTotals:
    """Running totals backed by a deduplication ledger with one narrow entry per record.

    Each commit to the totals also records the ledger version it includes, so a job that crashes
    between the two writes catches up on its next batch. Late records must not be dropped by a
    watermark, so deduplicating in streaming state would mean retaining every key indefinitely.
    The ledger uses shared storage instead, and a batch reads only the segments it touches.
    """

    def __init__(self, spark: SparkSession, path: str, spec: AggregationSpec):
        """Open the totals table at ``path``. It can be read like any table with its layout."""
        self.ledger = VersionedTable(
            spark, f"{path}/_ledger", record_layout(spec.entry)
        )
        self.table = VersionedTable(spark, path, spec.layout)
        self._tally = spec

    def add(self, entries: DataFrame) -> None:
        """Append unseen entries to the ledger and update the totals. Input keys must be unique."""
        with cached(entries):
            self.ledger.append_new(entries)
        self.catch_up()

    def pending(self) -> DataFrame:
        """Return the ledger entries not yet included in the totals."""
        return self.ledger.read(after_version=self.table.position_in(self.ledger))

    def catch_up(self) -> None:
        """Merge pending entries into the affected partitions and propagate the ledger metadata."""
        snapshot = self.ledger.snapshot()
        if snapshot.version == self.table.position_in(self.ledger):
            return
        metadata = {**snapshot.notes, FOLLOWED_UP_TO: snapshot.version}
        delta_df = self._merged(self._tally.partials(self.pending()))
        if self.table.exists():
            with cached(delta_df):
                current_df = self.table.read(self.table.parts_of(delta_df)).select(
                    delta_df.columns
                )
                self.table.replace_parts(
                    self._merged(delta_df.union(current_df)), notes=metadata
                )
        else:
            self.table.replace_parts(delta_df, notes=metadata)
        self.ledger.compact()

    def _merged(self, df: DataFrame) -> DataFrame:
        agg_exprs = (
            agg_func(name).alias(name) for name, agg_func in self._tally.merge.items()
        )
        return df.groupBy(*self._tally.layout.key).agg(*agg_exprs)
