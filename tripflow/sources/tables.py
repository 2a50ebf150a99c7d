"""Output tables that support idempotent writes after a retry or a crash.

Both table types are plain directories written by Spark's built-in writers. Files are never deleted
or overwritten, and each table assumes a single writer. In names, ``part`` is a partition value.
"""

import json
import logging
import re
import uuid
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import reduce
from itertools import accumulate, pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.sources.files import FileSystemDirectory
from tripflow.sources.layouts import ParquetLayout
from tripflow.sources.views import replace_view
from tripflow.workspace import collect_bounded, create_small_dataframe

log = logging.getLogger(__name__)

MAX_PARTS = 1_000_000
MAX_BROADCAST_KEYS = 100_000
MAX_WRITES_PER_PART = 50
# Above MAX_STRETCHES sort-key buckets, scan whole partitions. Otherwise use a few range filters.
MAX_STRETCHES, MAX_RANGES = 10_000, 16
_NULL_PART = "__HIVE_DEFAULT_PARTITION__"
_WHOLE_TABLE = ""
_SNAPSHOT_FILES = "_snapshot-*.json"
_VIEWS = "_views"  # holds an empty marker file named after each registered view
# A versioned table keeps its data files, including superseded ones, in a hidden directory and
# exposes only this marker. A direct read fails with the marker's name instead of double counting.
_DATA = "_data"
_NOTE = "read-this-table-through-tripflow-publish-view.txt"
# Snapshot metadata keys that track incremental load progress from a source table.
FOLLOWED_UP_TO = "followed_up_to"
_COMPACTED_IN = "compacted_in"


def _coalesce_ranges(ranges: Sequence[tuple]) -> list[tuple]:
    """Merge sorted ranges into at most ``MAX_RANGES`` ranges, splitting at the widest gaps."""
    lows = [low for low, _ in ranges]
    highs = list(accumulate((high for _, high in ranges), max))
    gap_indices = sorted(range(1, len(lows)), key=lambda i: highs[i - 1] - lows[i])
    boundaries = [0, *sorted(gap_indices[: MAX_RANGES - 1]), len(lows)]
    return [
        (lows[start], highs[end - 1])
        for start, end in pairwise(boundaries)
        if start < end
    ]


class AppendTable:
    """An append-only table stored in partition directories."""

    def __init__(self, spark: SparkSession, path: str, layout: ParquetLayout):
        self.spark = spark
        self.path = path
        self.layout = layout
        self._folder = FileSystemDirectory(spark, path)

    @property
    def _base(self) -> str:
        return self.path

    def exists(self) -> bool:
        """Return whether the table has been written to."""
        return self._folder.exists()

    def read(self, parts: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing the others."""
        directories = [_WHOLE_TABLE] if parts is None else map(self._folder_name, parts)
        return self._load(filter(self._folder.exists, directories))

    def parts_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partition values of ``rows``."""
        if not self.layout.split:
            return [_WHOLE_TABLE]
        partitions_df = rows.select(self._part()).distinct()
        return [
            part for (part,) in collect_bounded(partitions_df, "folders", MAX_PARTS)
        ]

    def around(self, rows: DataFrame) -> DataFrame:
        """Read candidate key matches for ``rows``, pruning by partition and sort-key range."""
        order = self.layout.order
        if not order:
            return self.read(self.parts_of(rows))
        sort_key = order.to_number(order.column)
        buckets = rows.groupBy(self._part(), F.floor(sort_key / order.stretch))
        bounds = (
            buckets.agg(F.min(sort_key), F.max(sort_key))
            .limit(MAX_STRETCHES + 1)
            .toArrow()
        )
        if bounds.num_rows > MAX_STRETCHES:
            return self.read(self.parts_of(rows))
        parts, _, lows, highs = (column.to_pylist() for column in bounds.columns)
        predicates = (
            order.between(low, high)
            for low, high in _coalesce_ranges(sorted(zip(lows, highs)))
        )
        return self.read(set(parts)).filter(reduce(or_, predicates, F.lit(False)))

    def missing(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the table, using ``around`` to prune the scan.

        Only the keys are joined at first. Few will match unless this is a rerun, so the matches
        can usually be broadcast to avoid shuffling the full rows.
        """
        if not self.exists():
            return rows
        key = list(self.layout.key)
        existing_keys = self.around(rows).select(key)
        matches = (
            existing_keys.join(rows, key, "left_semi")
            .limit(MAX_BROADCAST_KEYS + 1)
            .toArrow()
        )
        if matches.num_rows == 0:
            return rows
        if matches.num_rows <= MAX_BROADCAST_KEYS:
            existing_keys = F.broadcast(
                self.spark.createDataFrame(matches, existing_keys.schema)
            )
        return rows.join(existing_keys, key, "left_anti")

    def append(self, rows: DataFrame, regroup: bool = True) -> None:
        """Append ``rows`` without deduplicating. See ``Layout.writer`` for ``regroup``."""
        # With the default attempt ID, the commit would include leftover output from a killed job.
        options = {"mapreduce.job.application.attempt.id": 1 + uuid.uuid4().int % 2**30}
        self.layout.writer(rows, regroup).options(**options).mode("append").save(
            self.path
        )
        log.info("%s: appended", self.path)

    def append_new(self, rows: DataFrame) -> None:
        """Append the rows whose key is not in the table yet. ``rows`` must have unique keys.

        This is idempotent: a retry completes an interrupted write, and otherwise adds nothing.
        """
        self.append(self.missing(rows))

    def _part(self) -> Column:
        return F.coalesce(self.layout.split.value().cast("string"), F.lit(_NULL_PART))

    def _folder_name(self, part: str) -> str:
        return f"{self.layout.split.name}={part}" if self.layout.split else _WHOLE_TABLE

    def _load(self, directories: Iterable[str]) -> DataFrame:
        paths = [f"{self._base}/{directory}" for directory in directories]
        if not paths:
            return create_small_dataframe(self.spark, [], self.layout.full_schema)
        return self.layout.load(self.spark.read.option("basePath", self._base), paths)


@dataclass(frozen=True)
class Snapshot:
    """The manifest for one version of a table."""

    version: int = 0
    parts: dict[str, list[str]] = field(
        default_factory=dict
    )  # write IDs by partition value
    notes: dict = field(
        default_factory=dict
    )  # progress metadata recorded by the writer


@dataclass(frozen=True)
class StagedWrite:
    """Data that has been written but not yet committed."""

    write: str
    parts: list[str]


def _parse_version(write_id: str) -> int:
    return int(write_id.partition("_")[0])


def _snapshot_filename(version: int) -> str:
    return f"_snapshot-{version:010d}.json"


class VersionedTable(AppendTable):
    """A table with atomic, snapshot-based commits.

    Each write is staged in its own directory and committed by creating a small snapshot file
    that lists the active directories. Unaffected partitions are not copied.
    """

    _latest: Snapshot | None = None

    @property
    def _base(self) -> str:
        return f"{self.path}/{_DATA}"

    def snapshot(self) -> Snapshot:
        """Return the latest snapshot, listing the directory only if the cache is empty or stale."""
        if not (self._latest and self._is_latest(self._latest.version)):
            name = self._folder.last_name(_SNAPSHOT_FILES)
            self._latest = Snapshot(
                **json.loads(self._folder.read_text(name)) if name else {}
            )
        return self._latest

    def exists(self) -> bool:
        return self.snapshot().version > 0

    def last_part(self) -> str | None:
        """Return the maximum non-null partition value, such as the latest day, without a scan."""
        return max(self.snapshot().parts.keys() - {_NULL_PART}, default=None)

    def read(
        self, parts: Collection[str] | None = None, after_version: int = 0
    ) -> DataFrame:
        """Read the table, optionally only the given partitions or writes after a version."""
        return self._load(self._folders(parts, after_version))

    def append(
        self, rows: DataFrame, regroup: bool = True, notes: Mapping | None = None
    ) -> None:
        staged = self.stage(rows, regroup)
        if staged.parts or notes:
            self.publish(staged, notes=notes)

    def replace_parts(
        self, rows: DataFrame, regroup: bool = True, notes: Mapping | None = None
    ) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
        staged = self.stage(rows, regroup)
        self.publish(staged, replacing=staged.parts, notes=notes)

    def replace_all(self, rows: DataFrame, regroup: bool = True) -> None:
        """Overwrite the whole table with ``rows``, which may be derived from the table itself."""
        self.publish(self.stage(rows, regroup), replacing=self.snapshot().parts)

    def upsert(self, rows: DataFrame, notes: Mapping | None = None) -> None:
        """Insert ``rows``, replacing existing rows with the same key. Input keys must be unique."""
        key = list(self.layout.key)
        columns = self.layout.schema.names
        if self.exists():
            unchanged_df = self.read(self.parts_of(rows)).join(
                rows.select(key), key, "left_anti"
            )
            rows = unchanged_df.select(columns).union(rows.select(columns))
        self.replace_parts(rows, notes=notes)

    def compact(self, settled_only: bool = False) -> None:
        """Compact partitions fragmented by many small writes, to keep reads efficient.

        ``settled_only`` skips partitions touched by the latest write, for when active partitions
        are too large to rewrite. Incremental downstream tables must catch up before compaction.
        """
        snapshot = self.snapshot()
        fragmented = [
            part
            for part, write_ids in snapshot.parts.items()
            if len(write_ids) > MAX_WRITES_PER_PART
            and not (settled_only and _parse_version(write_ids[-1]) == snapshot.version)
        ]
        if fragmented:
            self.replace_parts(
                self.read(fragmented), notes={_COMPACTED_IN: snapshot.version + 1}
            )

    def position_in(self, source: "VersionedTable") -> int:
        """Return the version of ``source`` after which this table's incremental load resumes."""
        processed_version = self.snapshot().notes.get(FOLLOWED_UP_TO, 0)
        return max(processed_version, source.snapshot().notes.get(_COMPACTED_IN, 0))

    def stage(self, rows: DataFrame, regroup: bool = True) -> StagedWrite:
        """Write ``rows`` for the next version without committing them."""
        write_id = f"{self.snapshot().version + 1:010d}_{uuid.uuid4().hex[:8]}"
        self.layout.writer(rows, regroup).save(f"{self._base}/write={write_id}")
        if not self.layout.split:
            return StagedWrite(write_id, [_WHOLE_TABLE])
        directories = self._folder.names(f"{_DATA}/{self._write_folder(write_id, '*')}")
        return StagedWrite(
            write_id, [directory.partition("=")[2] for directory in directories]
        )

    def read_draft(self, staged: StagedWrite) -> DataFrame:
        """Read staged rows so that they can be validated or copied before the commit."""
        return self._load(
            self._write_folder(staged.write, part) for part in staged.parts
        )

    def publish(
        self,
        staged: StagedWrite,
        replacing: Iterable[str] = (),
        notes: Mapping | None = None,
    ) -> None:
        """Commit a staged write, superseding the existing rows of the partitions in ``replacing``.

        Raises ``FileExistsError`` if another write was committed after staging began.
        """
        current = self.snapshot()
        replaced = set(replacing)
        parts = {
            part: writes
            for part, writes in current.parts.items()
            if part not in replaced
        }
        parts |= {part: [*parts.get(part, []), staged.write] for part in staged.parts}
        updated = Snapshot(
            _parse_version(staged.write), parts, {**current.notes, **(notes or {})}
        )
        self._folder.create_text(
            _snapshot_filename(updated.version), json.dumps(asdict(updated))
        )
        self._latest = updated
        if updated.version == 1:
            self._folder.create_text(
                _NOTE, f"{_DATA} also holds rows that have been replaced.\n"
            )
        self._refresh_views()
        log.info(
            "%s: version %d, %d parts written",
            self.path,
            updated.version,
            len(staged.parts),
        )

    def add_view(self, name: str) -> None:
        """Register a catalog view over this Parquet table, refreshed after every commit."""
        if not re.fullmatch(r"\w+(\.\w+)*", name):
            raise ValueError(f"{name!r} is not a plain name for a view")
        views_dir = FileSystemDirectory(self.spark, f"{self.path}/{_VIEWS}")
        if not views_dir.exists(name):
            views_dir.create_text(name, "")
        self._refresh_views()

    def unused_paths(self) -> list[str]:
        """List superseded or orphaned directories and old snapshots for retention cleanup."""
        version = self.snapshot().version
        active_dirs = set(self._folders())
        active_writes, unused = {
            directory.partition("/")[0] for directory in active_dirs
        }, []
        for write in self._folder.names(f"{_DATA}/write=*"):
            if write in active_writes:
                paths = (
                    f"{write}/{name}"
                    for name in self._folder.names(f"{_DATA}/{write}/*=*")
                )
                unused += [
                    f"{_DATA}/{path}" for path in paths if path not in active_dirs
                ]
            elif _parse_version(write.removeprefix("write=")) <= version:
                unused.append(f"{_DATA}/{write}")
        latest = _snapshot_filename(version)
        unused += [
            name for name in self._folder.names(_SNAPSHOT_FILES) if name < latest
        ]
        return [f"{self.path}/{name}" for name in unused]

    def _folders(
        self, parts: Collection[str] | None = None, after_version: int = 0
    ) -> list[str]:
        writes_by_partition = self.snapshot().parts
        return [
            self._write_folder(write_id, part)
            for part in (writes_by_partition if parts is None else parts)
            for write_id in writes_by_partition.get(part, [])
            if _parse_version(write_id) > after_version
        ]

    def _refresh_views(self) -> None:
        for name in self._folder.names(f"{_VIEWS}/*"):
            replace_view(
                self.spark, name, self._base, self._folders(), self.layout.full_schema
            )

    def _is_latest(self, version: int) -> bool:
        exists, has_next = (
            self._folder.exists(_snapshot_filename(n)) for n in (version, version + 1)
        )
        return exists and not has_next

    def _write_folder(self, write_id: str, part: str) -> str:
        return f"write={write_id}/{self._folder_name(part)}"
