"""Deployment inventories of a server fleet: flatten, current state and plans.

Servers answer inventory polls in two JSON shapes: a server reply lists its
containers under ``result.containers.container``, a controller reply under
``container-spec``. Each element names a container id, a release
(group, artifact, version) and a status. Replies are parsed once, in the JVM,
into a VARIANT; a reply that is not JSON or has no list is unusable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskscope.functions import release as rel
from taskscope.functions.payloads import parsed
from taskscope.operators.cases import ENDED
from taskscope.operators.ordering import previous_value, with_position
from taskscope.operators.tasks import OPEN_STATUSES

# Where each reply shape keeps its container list.
SERVER_LIST_PATH = "$.result.containers.container"
CONTROLLER_LIST_PATH = "$['container-spec']"

# Largest run of missing fleet positions expanded from one row.
GAP_CHUNK = 10_000


def container_list(payload: Column) -> Column:
    """The reply's container list as ``array<variant>``; NULL when the payload is
    not JSON or holds no list (an empty list is a list)."""
    value = parsed(payload)
    return F.coalesce(F.try_variant_get(value, SERVER_LIST_PATH, "array<variant>"),
                      F.try_variant_get(value, CONTROLLER_LIST_PATH, "array<variant>"))


def _element_fields(element: Column) -> list[Column]:
    def get(path: str) -> Column:
        return F.try_variant_get(element, path, "string")
    return [get("$['container-id']").alias("container_id"),
            get("$['release-id']['group-id']").alias("group_id"),
            get("$['release-id']['artifact-id']").alias("artifact_id"),
            get("$['release-id']['version']").alias("version"),
            get("$['status']").alias("status")]


def flatten_inventory(replies: DataFrame) -> DataFrame:
    """One row per listed container of every usable reply, with its 0-based place."""
    listed = replies.select("reply_id", "server_id", "source", "polled_at",
                            container_list(F.col("payload")).alias("_list"))
    rows = listed.select("reply_id", "server_id", "source", "polled_at",
                         F.posexplode("_list").alias("pos", "_e"))
    return rows.select("reply_id", F.col("pos").cast("int").alias("pos"), "server_id", "source",
                       "polled_at", *_element_fields(F.col("_e")))


def current_replies(replies: DataFrame) -> DataFrame:
    """Per server, its latest usable reply (greatest polled_at, then reply_id),
    with the container list. One aggregation: every partition keeps only its
    newest reply per server before the shuffle."""
    listed = (replies.select("reply_id", "server_id", "polled_at",
                             container_list(F.col("payload")).alias("_list"))
              .where(F.col("_list").isNotNull()))
    newest = listed.groupBy("server_id").agg(
        F.max_by(F.struct("reply_id", "_list"), F.struct("polled_at", "reply_id")).alias("_r"))
    return newest.select("server_id", F.col("_r.reply_id").alias("reply_id"),
                         F.col("_r._list").alias("_list"))


def inventory_of(current: DataFrame) -> DataFrame:
    """One row per listed container of the current replies (``current_replies``)."""
    rows = current.select("server_id", "reply_id", F.posexplode("_list").alias("pos", "_e"))
    return rows.select("server_id", F.col("pos").cast("int").alias("pos"), "reply_id",
                       *_element_fields(F.col("_e")))


def current_inventory(replies: DataFrame) -> DataFrame:
    """What each server runs now: one row per container of its latest usable reply."""
    return inventory_of(current_replies(replies))


def fleet(replies: DataFrame) -> DataFrame:
    """Servers with a usable reply, an empty list included."""
    return current_replies(replies).select("server_id")


def deployed_versions(inventory: DataFrame) -> DataFrame:
    """Per server and (group, artifact): the version of the last matching element
    in list order (the last, not the highest)."""
    return inventory.groupBy("server_id", "group_id", "artifact_id").agg(
        F.max_by("version", "pos").alias("version"))


def deployed_version(replies: DataFrame, group_id: str, artifact_id: str) -> DataFrame:
    """Per fleet server, the deployed version of one artifact, ``''`` if none."""
    current = current_replies(replies)
    inv = inventory_of(current).where(
        (F.col("group_id") == group_id) & (F.col("artifact_id") == artifact_id))
    found = deployed_versions(inv).select("server_id", "version")
    return (current.select("server_id").join(found, "server_id", "left")
            .select("server_id", F.coalesce("version", F.lit("")).alias("version")))


def manifest_entries(hosts: DataFrame) -> DataFrame:
    """Distinct artifacts listed in each host's manifest, with the host's server id.

    User data that is not a JSON manifest gives no rows.
    """
    arts = F.try_variant_get(parsed(F.col("user_data")), "$.artifacts", "array<variant>")
    rows = hosts.select("private_ip", rel.server_id(F.col("private_ip")).alias("server_id"),
                        F.explode(arts).alias("_a"))
    return rows.select(
        "private_ip", "server_id",
        F.try_variant_get("_a", "$.group_id", "string").alias("group_id"),
        F.try_variant_get("_a", "$.artifact_id", "string").alias("artifact_id"),
        F.try_variant_get("_a", "$.version", "string").alias("version"),
    ).distinct()


def release_plan(hosts: DataFrame, replies: DataFrame) -> DataFrame:
    """Actions that bring every registered server to the releases of its manifest.

    Per server and wanted release, against the version the server runs now
    (both trimmed): the same version (case ignored) gives REPLACE; otherwise
    DEPLOY the wanted version and UNDEPLOY the old one if there is one. Each
    server is judged on its own inventory, and each action is named once, even if the
    manifest repeats a release with other white space.
    """
    current = current_replies(replies)
    wanted = manifest_entries(hosts).join(current.select("server_id"), "server_id", "left_semi")
    old = deployed_versions(inventory_of(current)).withColumnRenamed("version", "_old")
    pairs = wanted.join(old, ["server_id", "group_id", "artifact_id"], "left")
    new_v = rel.clean_version(F.col("version"))
    old_v = F.coalesce(rel.clean_version(F.col("_old")), F.lit(""))
    same = F.lower(new_v) == F.lower(old_v)

    def act(name: str, version: Column) -> Column:
        return F.struct(F.lit(name).alias("action"), version.alias("version"))

    actions = F.when(same, F.array(act("REPLACE", new_v))).when(
        old_v == F.lit(""), F.array(act("DEPLOY", new_v))).otherwise(
        F.array(act("DEPLOY", new_v), act("UNDEPLOY", old_v)))
    rows = pairs.select("server_id", "group_id", "artifact_id", F.explode(actions).alias("_a"))
    return rows.select("server_id", "group_id", "artifact_id",
                       F.col("_a.action").alias("action"), F.col("_a.version").alias("version"),
                       F.concat(F.col("artifact_id"), F.lit("_"), F.col("_a.version"))
                       .alias("container_id")).distinct()


def release_impact(hosts: DataFrame, replies: DataFrame, process_instance: DataFrame, task: DataFrame) -> DataFrame:
    """Per container, the servers that run it before and after the release plan, and its running work.

    ``stranded`` marks containers with unfinished instances that no server would run
    afterwards. Where the plan both deploys and removes a container on a server, the removal
    comes last. Containers without servers and without unfinished instances are left out.
    """
    listed = current_inventory(replies).select("server_id", "container_id", F.lit("LISTED").alias("action"))
    planned = release_plan(hosts, replies).select("server_id", "container_id", "action")
    action = F.col("action")
    states = listed.unionByName(planned).where("container_id is not null").groupBy("server_id", "container_id").agg(
        F.bool_or(action == "LISTED").alias("before"),
        (F.bool_or(action != "UNDEPLOY") & ~F.bool_or(action == "UNDEPLOY")).alias("after"))
    servers = states.groupBy("container_id").agg(F.count_if("before").alias("servers_before"), F.count_if("after").alias("servers_after"))

    unfinished = process_instance.where(~F.col("status").isin(*ENDED)).select(F.col("id").alias("process_instance_id"), "container_id")
    open_tasks = task.where(F.col("status").isin(*OPEN_STATUSES)).groupBy("process_instance_id").agg(F.count("*").alias("open_tasks"))
    work = unfinished.join(open_tasks, "process_instance_id", "left").where("container_id is not null").groupBy("container_id").agg(
        F.count("*").alias("unfinished_instances"), F.sum("open_tasks").alias("open_tasks"))

    counts = ["servers_before", "servers_after", "unfinished_instances", "open_tasks"]
    rows = servers.join(work, "container_id", "full").na.fill(0, counts)
    return rows.where("servers_before > 0 or servers_after > 0 or unfinished_instances > 0").select(
        "container_id", *counts, F.expr("unfinished_instances > 0 and servers_after = 0").alias("stranded"))


def bootstrap_plan(hosts: DataFrame, replies: DataFrame) -> DataFrame:
    """For hosts whose server never registered with the controller: one row per
    distinct artifact of the host's manifest."""
    candidates = hosts.where(F.col("user_data").contains("artifacts"))
    registered = replies.where(F.col("source") == "controller").select("server_id").distinct()
    entries = manifest_entries(candidates).join(registered, "server_id", "left_anti")
    return entries.select("private_ip", "server_id", "group_id", "artifact_id", "version")


def container_drift(replies: DataFrame) -> DataFrame:
    """(server, container) pairs where a fleet server lacks a container that
    another server currently lists.

    The answer is the complement of what servers list, so it is built from the
    gaps in each container's list of servers rather than by pairing every
    server with every container: fleet servers get dense ranks 1..N, each
    container's listing ranks are sorted, and every gap between consecutive
    ranks (and before the first and after the last) expands into exactly the
    missing ranks. Work grows with the input plus the answer.
    """
    current = current_replies(replies)
    servers = current.select("server_id")
    ranked = with_position(servers, [F.col("server_id").asc()], "rank")
    n = ranked.count()
    present = (inventory_of(current).select("server_id", "container_id")
               .where(F.col("container_id").isNotNull()).distinct()
               .join(ranked, "server_id", "inner").select("container_id", "rank"))
    with_prev = previous_value(present, ["container_id"], "rank", "rank", "_prev", "_has_prev")
    inner_gaps = with_prev.select(
        "container_id",
        (F.coalesce(F.col("_prev"), F.lit(0)) + 1).alias("lo"),
        (F.col("rank") - 1).alias("hi"))
    tail_gaps = present.groupBy("container_id").agg((F.max("rank") + 1).alias("lo")).withColumn(
        "hi", F.lit(n).cast("long"))
    gaps = inner_gaps.unionByName(tail_gaps).where(F.col("lo") <= F.col("hi"))
    # Long gaps are cut into chunks, spread over tasks, then expanded.
    chunks = gaps.select(
        "container_id", "hi",
        F.explode(F.sequence(F.col("lo"), F.col("hi"), F.lit(GAP_CHUNK).cast("long"))).alias("lo"))
    missing = (chunks.repartition("container_id", "lo")
               .select("container_id", F.explode(F.sequence(
                   F.col("lo"), F.least(F.col("hi"), F.col("lo") + GAP_CHUNK - 1))).alias("rank")))
    return missing.join(ranked, "rank", "inner").select("server_id", "container_id")


def container_coverage(replies: DataFrame) -> DataFrame:
    """Per container in the fleet, how many servers list it now and how many do not.

    One row per container however large the fleet is, unlike ``container_drift``, which
    names every pair.
    """
    current = current_replies(replies)
    listed = inventory_of(current).where("container_id is not null").select("server_id", "container_id").distinct()
    size = current.agg(F.count("*")).scalar()
    return listed.groupBy("container_id").agg(F.count("*").alias("listed_on")).withColumn(
        "missing_on", size - F.col("listed_on"))


def version_skew(replies: DataFrame) -> DataFrame:
    """Artifacts that fleet servers currently run at two or more versions
    (trimmed, case ignored), with the sorted versions and the number of servers."""
    inv = current_inventory(replies).select(
        "server_id", "group_id", "artifact_id",
        F.lower(rel.clean_version(F.col("version"))).alias("v"))
    per = inv.groupBy("group_id", "artifact_id").agg(
        F.array_sort(F.collect_set("v")).alias("versions"),
        F.count_distinct("server_id").alias("servers"))
    return per.where(F.size("versions") >= 2)


def release_keys(inventory_rows: DataFrame) -> DataFrame:
    """Release coordinates, container key and private address of inventory rows."""
    return inventory_rows.select(
        "reply_id", "pos",
        rel.coordinates(F.col("group_id"), F.col("artifact_id"), F.col("version")).alias("gav"),
        rel.container_id(F.col("artifact_id"), F.col("version")).alias("container_key"),
        rel.private_ip(F.col("server_id")).alias("private_ip"))

