"""DuckDB reference query for the output of streaming cluster assignment after a replay."""

from tripflow.plans.common_sql import RESULTS, clustered

STREAM_ASSIGN_CLUSTERS = f"""
    SELECT msg_partition, msg_offset, msg_time, cluster_id, center_distance, confort, travel_cost
    FROM {clustered(RESULTS)}"""
