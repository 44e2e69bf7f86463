"""Release coordinates and server naming of a deployment fleet."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from taskscope.functions.payloads import strip_json_space

SERVER_PREFIX = "ip-"


def clean_version(version: Column) -> Column:
    """A version without surrounding white space."""
    return strip_json_space(version)


def coordinates(group_id: Column, artifact_id: Column, version: Column) -> Column:
    """``group:artifact:version`` with the version trimmed; NULL if a part is NULL."""
    return F.concat(group_id, F.lit(":"), artifact_id, F.lit(":"), clean_version(version))


def container_id(artifact_id: Column, version: Column) -> Column:
    """The container id of a release: ``artifact_version`` with the version trimmed."""
    return F.concat(artifact_id, F.lit("_"), clean_version(version))


def server_id(private_ip: Column) -> Column:
    """The server id of a host: ``ip-`` and the private address with dots as dashes."""
    return F.concat(F.lit(SERVER_PREFIX), F.translate(private_ip, ".", "-"))


def private_ip(server: Column) -> Column:
    """The private address behind a server id."""
    return F.translate(F.regexp_replace(server, "^" + SERVER_PREFIX, ""), "-", ".")


def same_version(a: Column, b: Column) -> Column:
    """Versions equal after trimming, ignoring case."""
    return F.lower(clean_version(a)) == F.lower(clean_version(b))
