"""Copies of the audit tables for testers: people's ids replaced, free text removed."""

from __future__ import annotations

import secrets
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskscope.session import checkpointed

# Columns that hold a person's id, and free text, by table.
PERSON_COLUMNS = {
    "process_instance": ("initiator",), "task": ("actual_owner", "created_by"),
    "task_event": ("user_id",), "potential_owner": ("entity_id",),
}
FREE_TEXT = {"task": "description", "task_event": "message"}
FREE_TEXT_VARIABLES = ("overview", "comment")


def alias_of(person: Column, secret: str) -> Column:
    """The alias of an id: a keyed digest, so it is the same everywhere and needs no lookup."""
    inner = F.sha2(F.concat(F.lit(secret), person), 256)
    return F.concat(F.lit("person-"), F.sha2(F.concat(F.lit(secret), inner), 256))


def _is_person(table: str) -> Column:
    """Owner rows name people and groups; groups keep their names."""
    return F.col("entity_type").eqNullSafe("User") if table == "potential_owner" else F.lit(True)


def masked(name: str, table: DataFrame, secret: str) -> DataFrame:
    """One audit table with aliases for people and null for free text; all else stays."""
    changed = {c: F.when(_is_person(name), alias_of(F.col(c), secret)).otherwise(F.col(c)) for c in PERSON_COLUMNS.get(name, ())}
    if name in FREE_TEXT:
        changed[FREE_TEXT[name]] = F.lit(None).cast("string")
    if name == "task_variable":
        plain = F.regexp_replace(F.lower("name"), r"(?U)^\s+|\s+$", "")
        changed["value"] = F.when(~F.coalesce(plain.isin(*FREE_TEXT_VARIABLES), F.lit(False)), F.col("value"))
    return table.withColumns(changed) if changed else table


def mask_tables(tables: Mapping[str, DataFrame], out_dir: str, secret: str | None = None) -> DataFrame:
    """Write a masked copy of each table to ``<out_dir>/<table>.parquet``; return who has which alias.

    The directory has ``person_id``, ``alias`` and ``uses``, the number of values replaced. It is
    not written beside the copy: it stays with the owner of the data.

    Without a ``secret`` every copy gets a new one, which is then forgotten. Give one to have
    the same aliases in a later copy. Spark's event log and plans show it, so keep those from
    readers of the copy. Tables that already hold aliases made with the same secret are refused.
    """
    secret = secret or secrets.token_hex(32)
    people = None
    for name, columns in PERSON_COLUMNS.items():
        ids = tables[name].where(_is_person(name)).select(F.explode(F.array(*columns)).alias("person_id"))
        people = ids if people is None else people.unionByName(ids)
    directory = checkpointed(people.where("person_id is not null").groupBy("person_id").agg(F.count("*").alias("uses")).select(
        "person_id", alias_of(F.col("person_id"), secret).alias("alias"), "uses"))
    names = directory.select("person_id").unionByName(tables["potential_owner"].select(F.col("entity_id").alias("person_id")))
    if not directory.join(names.withColumnRenamed("person_id", "alias"), "alias", "left_semi").isEmpty():
        raise ValueError("the tables already hold aliases made with this secret; use another one")
    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(lambda name: masked(name, tables[name], secret).write.parquet(f"{out_dir}/{name}.parquet"), tables))
    return directory
