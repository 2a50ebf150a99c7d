"""Streaming cluster assignment and incremental k-means centre updates."""

from dataclasses import dataclass
from datetime import date
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripflow.functions.centers import Centers
from tripflow.functions.geo import has_valid_coordinates
from tripflow.operators.clusters import with_cluster
from tripflow.operators.decoding import (
    archived_trips,
    decode_results,
    is_valid,
    deduplicate_by_record_key,
    rejected_bytes,
    rejected_records,
)
from tripflow.operators.kmeans import ClusterMembers, assign_points
from tripflow.schemas import (
    CENTER,
    COORDINATES,
    DATE,
    DOUBLE,
    LONG,
    TEXT,
    TIME,
    UPLOAD_ID,
    struct,
)
from tripflow.sources.files import FileSystemDirectory
from tripflow.sources.inputs import TableSource, read_centers
from tripflow.sources.layouts import ParquetLayout, sort_by_time, record_layout
from tripflow.sources.stores import PARTITION_BY_TRIP_DATE, record_quarantine_table
from tripflow.sources.tables import FOLLOWED_UP_TO, AppendTable, VersionedTable
from tripflow.sources.topics import StreamSource
from tripflow.streaming.replay import replay_topic
from tripflow.streaming.runner import AVAILABLE_NOW, Schedule, start_foreach_batch
from tripflow.workspace import (
    cached,
    fan_out,
    resolve_output_dir,
    get_shared_dir,
    create_small_dataframe,
)

_TAG = struct(
    msg_time=TIME,
    cluster_id=LONG,
    center_distance=DOUBLE,
    confort=TEXT,
    travel_cost=DOUBLE,
)
_TAGGED = record_layout(_TAG)
_FOLLOWED = ParquetLayout(
    struct(UPLOAD_ID, dict.fromkeys(COORDINATES, DOUBLE), agent_timestamp=TIME),
    key=["upload_id"],
    split=PARTITION_BY_TRIP_DATE,
    order=sort_by_time("agent_timestamp"),
)
_HISTORY = ParquetLayout(
    struct({"trip_date": DATE}, CENTER, trips=LONG), ["trip_date", "cluster_id"]
)


def tagged_trips_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table of priced trips with their cluster ID and distance to its centre."""
    return VersionedTable(spark, path, _TAGGED)


def center_history(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table of end-of-day cluster centres and cumulative trip counts."""
    return VersionedTable(spark, path, _HISTORY)


def start_tagging(
    results: StreamSource,
    checkpoint: str,
    centers: Centers,
    tagged: VersionedTable,
    quarantine: AppendTable,
    schedule: Schedule = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append each priced trip once with its assigned cluster, and quarantine malformed records."""

    def assign_clusters(batch_df: DataFrame) -> None:
        clustered_df = with_cluster(decode_results(batch_df), centers)
        fan_out(
            deduplicate_by_record_key(
                clustered_df, *_TAG.names, "status", rejected_bytes()
            ),
            lambda df: tagged.append_new(df.filter(is_valid())),
            lambda df: quarantine.append_new(rejected_records(df)),
        )
        tagged.compact()

    return start_foreach_batch(results, assign_clusters, checkpoint, schedule)


@dataclass(frozen=True)
class DayEnd:
    """End-of-day k-means state: cluster centres and their cumulative trip counts."""

    day: date | None
    centers: Centers
    counts: dict[int, int]

    def absorb(self, day: date, assignments: dict[int, ClusterMembers]) -> "DayEnd":
        """Return a new state with the assigned trips merged into each centre's running mean."""
        centers = dict(self.centers)
        counts = dict(self.counts)
        for cluster_id, members in assignments.items():
            counts[cluster_id] += members.count
            weight = members.count / counts[cluster_id]
            centers[cluster_id] = tuple(
                old * (1 - weight) + new * weight
                for old, new in zip(centers[cluster_id], members.mean)
            )
        return DayEnd(day, centers, counts)

    def rows(self) -> list[tuple]:
        """Return this state as ``center_history`` rows."""
        return [
            (self.day, cluster_id, *point, self.counts[cluster_id])
            for cluster_id, point in self.centers.items()
        ]


def get_last_two_day_ends(history: VersionedTable, initial: Centers) -> list[DayEnd]:
    """Return the last two end-of-day states, oldest first, padding the start with ``initial``."""
    initial_state = DayEnd(None, initial, dict.fromkeys(initial, 0))
    states_by_day: dict[date, DayEnd] = {}
    sorted_df = history.read().orderBy(F.desc("trip_date"))
    for day, cluster_id, *point, count in sorted_df.take(2 * len(initial)):
        state = states_by_day.setdefault(day, DayEnd(day, {}, {}))
        state.centers[cluster_id], state.counts[cluster_id] = tuple(point), count
    return [initial_state, initial_state, *reversed(states_by_day.values())][-2:]


def _update_centers_from_ledger(
    ledger: VersionedTable, initial: Centers, history: VersionedTable
) -> None:
    """Update centres from new ledger rows, recording the processed version in the same commit."""
    processed_version = history.position_in(ledger)
    latest_version = ledger.snapshot().version
    if processed_version == latest_version:
        return
    previous, current = get_last_two_day_ends(history, initial)
    rows_by_day = {}
    for partition in sorted(
        ledger.parts_of(ledger.read(after_version=processed_version))
    ):
        day = max(date.fromisoformat(partition), current.day or date.min)
        if day != current.day:
            previous = current
        current = current.absorb(
            day,
            assign_points(
                ledger.read([partition], processed_version), previous.centers
            ),
        )
        rows_by_day[day] = current.rows()
    updates_df = create_small_dataframe(
        history.spark, chain(*rows_by_day.values()), _HISTORY.schema
    )
    history.upsert(updates_df, notes={FOLLOWED_UP_TO: latest_version})
    ledger.compact(settled_only=True)


def start_center_tracking(
    uploads: StreamSource,
    checkpoint: str,
    initial: Centers,
    history: VersionedTable,
    schedule: Schedule = AVAILABLE_NOW,
) -> StreamingQuery:
    """Update centres from an upload stream one day at a time, without reprocessing earlier trips.

    Trips are assigned using the start-of-day centres, even if the day spans several batches. Late
    trips count towards the current day. A ledger stored with the history tracks processed uploads,
    so each is counted exactly once, even with a new checkpoint.
    """
    ledger = VersionedTable(history.spark, f"{history.path}/_ledger", _FOLLOWED)

    def update_centers(batch_df: DataFrame) -> None:
        valid_df = archived_trips(batch_df).filter(
            has_valid_coordinates("client", "driver")
        )
        with cached(valid_df.select(_FOLLOWED.schema.names)) as points_df:
            ledger.append_new(points_df)
        _update_centers_from_ledger(ledger, initial, history)

    return start_foreach_batch(uploads, update_centers, checkpoint, schedule)


def stream_assign_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the result topic through cluster assignment and return trips with their clusters."""
    root = resolve_output_dir(spark, output_dir)
    tagged = tagged_trips_table(spark, f"{root}/tagged_trips")
    quarantine = record_quarantine_table(spark, f"{root}/rejected_results")
    centers = read_centers(spark, data_dir)
    start = partial(
        start_tagging, centers=centers, tagged=tagged, quarantine=quarantine
    )
    replay_topic(spark, data_dir, "ride_results", start, runs=3)
    return tagged.read().select(_TAGGED.schema.names)


def stream_kmeans_update(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the cluster centres from unprocessed uploads and return the final centres.

    Each centre is the running mean of its assigned trips, so no retraining on historical data is
    needed. A later run with the same ``output_dir`` processes all new archive uploads, regardless
    of their trip date.
    """
    history = center_history(
        spark, f"{resolve_output_dir(spark, output_dir)}/center_history"
    )
    uploads = TableSource(spark, data_dir, "ride_archive")
    initial = read_centers(spark, data_dir)
    with FileSystemDirectory(spark, get_shared_dir(spark)).scratch() as checkpoint:
        start_center_tracking(uploads, checkpoint, initial, history).awaitTermination()
    final_state = get_last_two_day_ends(history, initial)[-1]
    return create_small_dataframe(spark, final_state.rows(), _HISTORY.schema).drop(
        "trip_date"
    )
