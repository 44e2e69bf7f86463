"""Deployment inventory jobs over the fleet's inventory replies and hosts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taskscope.operators import inventory as inv
from taskscope.sources.tables import read_table, read_tables

# The artifact whose deployed version the sample check asks for.
CHECKED_GROUP = "org.example.lending"
CHECKED_ARTIFACT = "review-rules"


def inventory_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per listed container of every usable inventory reply."""
    return inv.flatten_inventory(read_table(spark, data_dir, "server_reply"))


# Container lists of usable replies, in DuckDB SQL.
_LISTS_SQL = """
SELECT reply_id, server_id, source, polled_at,
  coalesce(json_extract(payload, '$.result.containers.container'),
           json_extract(payload, '$."container-spec"')) AS lst
FROM server_reply
WHERE payload IS NOT NULL AND json_valid(payload)
"""
_USABLE_SQL = f"""
SELECT * FROM ({_LISTS_SQL}) WHERE lst IS NOT NULL AND json_type(lst) = 'ARRAY'
"""
_ELEMENTS_SQL = f"""
SELECT reply_id, server_id, source, polled_at, CAST(g.i AS INTEGER) AS pos,
       json_extract(lst, '$[' || g.i || ']') AS e
FROM ({_USABLE_SQL}) u, generate_series(0, CAST(json_array_length(lst) AS BIGINT) - 1) AS g(i)
"""
_FIELDS = """
  json_extract_string(e, '$."container-id"') AS container_id,
  json_extract_string(e, '$."release-id"."group-id"') AS group_id,
  json_extract_string(e, '$."release-id"."artifact-id"') AS artifact_id,
  json_extract_string(e, '$."release-id".version') AS version,
  json_extract_string(e, '$.status') AS status"""

INVENTORY_FLATTEN_SQL = f"""
SELECT reply_id, pos, server_id, source, polled_at, {_FIELDS}
FROM ({_ELEMENTS_SQL}) x
"""

_CURRENT_SQL = f"""
SELECT * FROM ({_USABLE_SQL}) u
QUALIFY row_number() OVER (PARTITION BY server_id ORDER BY polled_at DESC, reply_id DESC) = 1
"""
_CURRENT_ROWS_SQL = f"""
SELECT server_id, pos, reply_id, {_FIELDS}
FROM ({_ELEMENTS_SQL}) x
WHERE reply_id IN (SELECT reply_id FROM ({_CURRENT_SQL}) c)
"""


def current_fleet_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each server runs now, from its latest usable reply."""
    return inv.current_inventory(read_table(spark, data_dir, "server_reply"))


CURRENT_FLEET_INVENTORY_SQL = _CURRENT_ROWS_SQL


def deployed_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per server, the deployed version of the checked artifact, '' if none."""
    return inv.deployed_version(read_table(spark, data_dir, "server_reply"),
                                CHECKED_GROUP, CHECKED_ARTIFACT)


DEPLOYED_VERSION_SQL = f"""
SELECT c.server_id, coalesce((
  SELECT arg_max(r.version, r.pos) FROM ({_CURRENT_ROWS_SQL}) r
  WHERE r.server_id = c.server_id AND r.group_id = '{CHECKED_GROUP}'
    AND r.artifact_id = '{CHECKED_ARTIFACT}'), '') AS version
FROM ({_CURRENT_SQL}) c
"""


def release_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deploy, replace and undeploy actions per registered server and manifest release."""
    host, replies = read_tables(spark, data_dir, "host", "server_reply")
    return inv.release_plan(host, replies)


def bootstrap_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest artifacts of hosts whose server has not registered yet."""
    host, replies = read_tables(spark, data_dir, "host", "server_reply")
    return inv.bootstrap_plan(host, replies)


_MANIFEST_SQL = """
SELECT DISTINCT private_ip, 'ip-' || replace(private_ip, '.', '-') AS server_id,
  json_extract_string(a, '$.group_id') AS group_id,
  json_extract_string(a, '$.artifact_id') AS artifact_id,
  json_extract_string(a, '$.version') AS version
FROM (SELECT private_ip, unnest(json_extract(user_data, '$.artifacts[*]')) AS a
      FROM host WHERE user_data IS NOT NULL AND json_valid(user_data)
        AND json_type(json_extract(user_data, '$.artifacts')) = 'ARRAY')
"""

BOOTSTRAP_PLAN_SQL = f"""
SELECT * FROM ({_MANIFEST_SQL}) m
WHERE m.private_ip IN (SELECT private_ip FROM host WHERE contains(user_data, 'artifacts'))
  AND m.server_id NOT IN (SELECT server_id FROM server_reply WHERE source = 'controller')
"""

RELEASE_PLAN_SQL = f"""
WITH w AS (
  SELECT m.server_id, m.group_id, m.artifact_id, trim(m.version) AS v,
    coalesce(trim((SELECT arg_max(r.version, r.pos) FROM ({_CURRENT_ROWS_SQL}) r
                   WHERE r.server_id = m.server_id AND r.group_id = m.group_id
                     AND r.artifact_id = m.artifact_id)), '') AS old
  FROM ({_MANIFEST_SQL}) m
  WHERE m.server_id IN (SELECT server_id FROM ({_CURRENT_SQL}) c)
), acts AS (
  SELECT server_id, group_id, artifact_id, 'REPLACE' AS action, v AS version FROM w
    WHERE lower(v) = lower(old)
  UNION ALL
  SELECT server_id, group_id, artifact_id, 'DEPLOY', v FROM w WHERE lower(v) <> lower(old)
  UNION ALL
  SELECT server_id, group_id, artifact_id, 'UNDEPLOY', old FROM w
    WHERE lower(v) <> lower(old) AND old <> ''
)
SELECT DISTINCT server_id, group_id, artifact_id, action, version, artifact_id || '_' || version AS container_id
FROM acts
"""


def release_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running work per container, and whether the planned release leaves it a server."""
    return inv.release_impact(*read_tables(spark, data_dir, "host", "server_reply", "process_instance", "task"))


RELEASE_IMPACT_SQL = f"""
WITH listed AS (SELECT DISTINCT server_id, container_id FROM ({_CURRENT_ROWS_SQL}) r WHERE container_id IS NOT NULL),
plan AS (SELECT * FROM ({RELEASE_PLAN_SQL}) p WHERE container_id IS NOT NULL),
afterwards AS (
  (SELECT server_id, container_id FROM listed UNION SELECT server_id, container_id FROM plan WHERE action <> 'UNDEPLOY')
  EXCEPT SELECT server_id, container_id FROM plan WHERE action = 'UNDEPLOY'),
unfinished AS (SELECT id, container_id FROM process_instance WHERE status NOT IN (2, 3)),
counts AS (
  SELECT container_id,
    (SELECT count(*) FROM listed l WHERE l.container_id = c.container_id) AS servers_before,
    (SELECT count(*) FROM afterwards a WHERE a.container_id = c.container_id) AS servers_after,
    (SELECT count(*) FROM unfinished u WHERE u.container_id = c.container_id) AS unfinished_instances,
    (SELECT count(*) FROM task t JOIN unfinished u ON u.id = t.process_instance_id WHERE u.container_id = c.container_id
       AND t.status IN ('Created', 'Ready', 'Reserved', 'InProgress', 'Suspended')) AS open_tasks
  FROM (SELECT container_id FROM listed UNION SELECT container_id FROM afterwards UNION SELECT container_id FROM unfinished) c
  WHERE container_id IS NOT NULL)
SELECT *, unfinished_instances > 0 AND servers_after = 0 AS stranded FROM counts
"""


def container_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Containers that a fleet server lacks while another server runs them."""
    return inv.container_drift(read_table(spark, data_dir, "server_reply"))


CONTAINER_DRIFT_SQL = f"""
WITH cur AS ({_CURRENT_ROWS_SQL}), f AS (SELECT server_id FROM ({_CURRENT_SQL}) c)
SELECT f.server_id, c.container_id
FROM f, (SELECT DISTINCT container_id FROM cur WHERE container_id IS NOT NULL) c
WHERE NOT EXISTS (SELECT 1 FROM cur WHERE cur.server_id = f.server_id
                  AND cur.container_id = c.container_id)
"""


def container_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each container of the fleet, how many servers run it and how many lack it."""
    return inv.container_coverage(read_table(spark, data_dir, "server_reply"))


CONTAINER_COVERAGE_SQL = f"""
SELECT container_id, count(DISTINCT server_id) AS listed_on,
       (SELECT count(*) FROM ({_CURRENT_SQL}) c) - count(DISTINCT server_id) AS missing_on
FROM ({_CURRENT_ROWS_SQL}) r WHERE container_id IS NOT NULL GROUP BY container_id
"""


def replica_version_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artifacts the fleet currently runs at more than one version."""
    return inv.version_skew(read_table(spark, data_dir, "server_reply"))


REPLICA_VERSION_SKEW_SQL = f"""
SELECT group_id, artifact_id, list_sort(list(DISTINCT lower(trim(version)))) AS versions,
       count(DISTINCT server_id) AS servers
FROM ({_CURRENT_ROWS_SQL}) r
GROUP BY group_id, artifact_id HAVING count(DISTINCT lower(trim(version))) >= 2
"""


def release_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release coordinates, container keys and addresses of every inventory row."""
    return inv.release_keys(inventory_flatten(spark, data_dir))


RELEASE_KEYS_SQL = f"""
SELECT reply_id, pos, group_id || ':' || artifact_id || ':' || trim(version) AS gav,
       artifact_id || '_' || trim(version) AS container_key,
       replace(regexp_replace(server_id, '^ip-', ''), '-', '.') AS private_ip
FROM ({INVENTORY_FLATTEN_SQL}) x
"""
