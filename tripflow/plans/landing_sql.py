"""DuckDB reference SQL for the landing queries."""

from tripflow.plans.common_sql import RESULTS, TRIP_COLUMNS, flatten_documents

FLATTEN_TRIPS = f"SELECT msg_partition, msg_offset, {TRIP_COLUMNS} FROM {RESULTS}"

LAND_TRIPS = f"SELECT *, agent_timestamp::DATE AS trip_date FROM ({FLATTEN_TRIPS})"

INDEX_UPSERT = f"""
    WITH incoming AS ({FLATTEN_TRIPS})
    SELECT msg_partition, msg_offset, 'replaced' AS change_kind, {TRIP_COLUMNS}
    FROM incoming SEMI JOIN ride_index USING (msg_partition, msg_offset)
    UNION ALL
    SELECT msg_partition, msg_offset, 'inserted', {TRIP_COLUMNS}
    FROM incoming ANTI JOIN ride_index USING (msg_partition, msg_offset)
    UNION ALL
    SELECT msg_partition, msg_offset, 'kept', {TRIP_COLUMNS}
    FROM {flatten_documents("ride_index")} ANTI JOIN incoming USING (msg_partition, msg_offset)"""
