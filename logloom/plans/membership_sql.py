"""SQL statements (DuckDB dialect) stating what the membership queries return."""

HEARTBEAT_LIVENESS_SQL = """
WITH seen AS (SELECT * FROM heartbeats WHERE ts <= TIMESTAMPTZ '2024-05-13 12:00:00+00'),
r AS (SELECT node_id, ts, memory, cores,
             row_number() OVER (PARTITION BY node_id ORDER BY ts, memory DESC NULLS LAST, cores DESC NULLS LAST) AS rn
      FROM seen WHERE kind = 'register'),
reg AS (SELECT node_id, ts AS registered_at, memory, cores FROM r WHERE rn = 1),
lb AS (SELECT reg.node_id, max(b.ts) AS last_beat
       FROM reg JOIN seen b ON b.node_id = reg.node_id AND b.kind = 'beat' AND b.ts >= reg.registered_at
       GROUP BY reg.node_id)
SELECT reg.node_id, reg.registered_at, reg.memory, reg.cores, lb.last_beat,
       coalesce(lb.last_beat >= TIMESTAMPTZ '2024-05-13 12:00:00+00' - INTERVAL 15 SECOND, false) AS alive
FROM reg LEFT JOIN lb ON lb.node_id = reg.node_id
"""

CLUSTER_CAPACITY_SQL = f"""
WITH s AS ({HEARTBEAT_LIVENESS_SQL})
SELECT count(*) AS registered_nodes, count(*) FILTER (WHERE alive) AS alive_nodes,
       CAST(coalesce(sum(memory) FILTER (WHERE alive), 0) AS BIGINT) AS memory,
       CAST(coalesce(sum(cores) FILTER (WHERE alive), 0) AS BIGINT) AS cores
FROM s
"""

LIVENESS_AT_LATEST_SQL = HEARTBEAT_LIVENESS_SQL.replace(
    "TIMESTAMPTZ '2024-05-13 12:00:00+00'", "(SELECT max(ts) FROM heartbeats)"
)
