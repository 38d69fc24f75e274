"""Fact tables in parts, so that a merge writes only the parts it changes.

A fact's part follows from its keys: facts of neighbouring date keys lie together, and a
table with very many facts a day deals those of each span of dates out into buckets.  New
dates get the next keys and thereby new parts, so a batch mostly changes the last few.

A version of such a table is a set of part folders, some written for an earlier version.
It is named by one path pattern that lists them, which Spark reads like any other path.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starline.schema import FACT_KEYS

DATES_PER_PART = 32
_COLUMN = "_part"
_FOLDER = re.compile(rf"[^{{,]+/{_COLUMN}=(\d+)")


def span_of(date_key: Column) -> Column:
    """The number of the span of dates that a date key lies in, 0 for NULL."""
    return F.ceil(F.coalesce(date_key, F.lit(0)) / DATES_PER_PART)


def part_number(buckets: int) -> Column:
    """The part of a fact, counted span by span."""
    *others, date = FACT_KEYS
    return (span_of(F.col(date)) * buckets + F.pmod(F.xxhash64(*others), F.lit(buckets))).cast("long")


def parts_of(version: str) -> dict[int, str]:
    """The parts of a version and their folders, relative to the table's folder."""
    return {int(m[1]): m[0] for m in _FOLDER.finditer(version)}


def buckets_of(version: str) -> int:
    """Into how many buckets the version deals each span of dates."""
    return int(re.search(r"-b(\d+)/", version)[1])


def version_of(table_path: str, folders: Iterable[str]) -> str:
    """The path pattern of the version that consists of these part folders."""
    return f"{table_path}/{{{','.join(sorted(folders))}}}"


def folder_of(version: str) -> str:
    """The folder of the table that a version belongs to."""
    return version[: version.index("/{")]


def select_parts(version: str, parts: Iterable[int]) -> str | None:
    """The version with only some of its parts; None without any."""
    known = parts_of(version)
    folders = [known[p] for p in parts if p in known]
    return version_of(folder_of(version), folders) if folders else None


def write_parts(facts: DataFrame, path: str, buckets: int) -> dict[int, str]:
    """Write ``facts`` in parts under ``path`` and return the folder of each part that has any.

    Small parts are written by one task each; large ones are split over several.
    """
    path = f"{path}-b{buckets}"
    name = path.rsplit("/", 1)[1]
    facts.withColumn(_COLUMN, part_number(buckets)).hint("rebalance", _COLUMN).write.partitionBy(_COLUMN).parquet(path)
    files = facts.sparkSession.read.schema(facts.schema).parquet(path).inputFiles()
    return {p: f"{name}/{_COLUMN}={p}" for p in {int(re.search(rf"/{_COLUMN}=(\d+)/", f)[1]) for f in files}}


def write_steps(facts: DataFrame, path: str, buckets: int, parts: Mapping[int, Iterable[int]]) -> dict[int, dict[int, str]]:
    """Write the ``parts`` that each step changes, given whole in ``facts`` with ``_step`` and ``_part``.

    Returns the folder of each part, by step.
    """
    path = f"{path}-b{buckets}"
    facts.hint("rebalance", "_step", _COLUMN).write.partitionBy("_step", _COLUMN).parquet(path)
    name = path.rsplit("/", 1)[1]
    return {step: {p: f"{name}/_step={step}/{_COLUMN}={p}" for p in changed} for step, changed in parts.items()}


def write_version(facts: DataFrame, path: str, buckets: int, others: Mapping[int, str] | None = None) -> str:
    """Write ``facts`` under ``path`` and return the version that they make with the parts ``others``."""
    folders = {**(others or {}), **write_parts(facts, path, buckets)}
    table_path, name = path.rsplit("/", 1)
    if not folders:
        folders = {0: f"{name}-b{buckets}/{_COLUMN}=0"}
        facts.limit(0).write.parquet(f"{table_path}/{folders[0]}")
    return version_of(table_path, folders.values())
