"""Helpers for resolving, building and encoding input and output paths."""

import os
import re
import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_URI_PATTERN = re.compile(r"[A-Za-z][A-Za-z0-9+.-]*:/")
_UNSAFE_SEGMENT_PATTERN = re.compile(r"\A[._]|[^A-Za-z0-9._-]")
_EMPTY_SEGMENT = "%"


def resolve(location: str | os.PathLike) -> str:
    """Return a URI unchanged, or a bare path as ``file://`` regardless of the default file system."""
    location = os.fspath(location)
    if not location:
        raise ValueError("a path must not be empty")
    return (
        location
        if _URI_PATTERN.match(location)
        else "file://" + os.path.abspath(location)
    )


def resolve_shared(spark: SparkSession, location: str | os.PathLike) -> str:
    """Resolve a location for state that executors write and read back.

    Bare paths are rejected on a cluster because each node would write to its own local disk.
    Use an explicit ``file://`` URI for a folder that is mounted on every node.
    """
    if not _URI_PATTERN.match(os.fspath(location)) and not runs_on_one_machine(spark):
        raise ValueError(
            f"{location} is local to each machine; give the URI of a shared folder"
        )
    return resolve(location)


def runs_on_one_machine(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def join_path(parent: str, *names: str) -> str:
    return "/".join([parent.removesuffix("/"), *names])


def unique_name(label: str) -> str:
    return f"{label}-{uuid.uuid4().hex}"


def segment(name: str) -> str:
    """Encode ``name`` as one path segment that is visible to Spark and safe from path traversal.

    Unsafe characters are percent-encoded; all others are left unchanged.
    """
    escaped = _UNSAFE_SEGMENT_PATTERN.sub(
        lambda match: "".join(f"%{byte:02X}" for byte in match[0].encode()), name
    )
    return escaped or _EMPTY_SEGMENT


def percent_decode(text: Column) -> Column:
    """Decode percent-encoded text, such as the file URIs in a scan's metadata."""
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)


def segment_name(file_uri: Column, levels_up: int) -> Column:
    """Decode the name encoded by ``segment`` in the folder ``levels_up`` levels above a file."""
    folder = percent_decode(F.element_at(F.split(file_uri, "/"), -1 - levels_up))
    return F.when(folder == _EMPTY_SEGMENT, "").otherwise(percent_decode(folder))
