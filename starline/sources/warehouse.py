"""The star's storage: versioned Parquet folders registered as catalog tables.

A table is never rewritten in place.  Each new version goes to a fresh folder;
only once it is complete is the catalog entry pointed at it.  Readers therefore
never see a partly written table, a job may read a table while it writes its
next version, and a failed job leaves the current versions untouched.

The fact table lies in parts (see :mod:`starline.sources.parts`).  A merge writes
only those it changes, and the next version shares all others with the last.  Silver
grows by a folder with every landing.  The catalog entries of these two are views, which
are replaced as a whole.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starline.schema import FACT_TABLE, SILVER_TABLE
from starline.sources.parts import buckets_of, parts_of, write_version


def _plain(path: str) -> str:
    """A path without its scheme and repeated slashes, which the catalog may write differently."""
    return re.sub(r"/+", "/", re.sub(r"^\w+:", "", path))


class Warehouse:
    """Silver and gold tables of one star under ``root``.

    ``silver`` and ``gold`` name the catalog namespaces the tables are
    registered in; they are created when missing.  A fact table that is written anew
    deals each span of dates out into ``fact_buckets`` parts; choose more where 32 days
    of sales are too much to rewrite for a few late ones.
    """

    def __init__(self, spark: SparkSession, root: str, silver: str = "silver", gold: str = "gold",
                 fact_buckets: int = 1):
        self.spark = spark
        self.root = root.rstrip("/")
        self.silver_ns = silver
        self.gold_ns = gold
        self.fact_buckets = fact_buckets
        self._has_namespaces = False

    @classmethod
    def for_run(cls, spark: SparkSession, root: str) -> "Warehouse":
        """A warehouse of a single run, with catalog namespaces of its own named after its folder."""
        name = re.sub(r"\W", "_", root.rstrip("/").rsplit("/", 1)[-1])
        return cls(spark, root, f"{name}_silver", f"{name}_gold")

    # -- names and paths -------------------------------------------------
    def qualified(self, table: str, layer: str = "gold") -> str:
        ns = self.gold_ns if layer == "gold" else self.silver_ns
        return f"{ns}.{table}"

    def new_version_path(self, table: str, layer: str = "gold") -> str:
        return f"{self.root}/{layer}/{table}/v-{uuid.uuid4().hex}"

    def ensure_namespaces(self) -> None:
        for ns in (self.silver_ns, self.gold_ns):
            self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{ns}`")
        self._has_namespaces = True

    # -- reading -----------------------------------------------------------
    def exists(self, table: str, layer: str = "gold") -> bool:
        return self.spark.catalog.tableExists(self.qualified(table, layer))

    def read(self, table: str, layer: str = "gold") -> DataFrame:
        return self.spark.table(self.qualified(table, layer))

    def read_or_empty(self, table: str, schema: T.StructType, layer: str = "gold") -> DataFrame:
        """The stored table, or zero rows with ``schema`` when it does not exist."""
        if self.exists(table, layer):
            return self.read(table, layer).select(*[f.name for f in schema.fields])
        return self.spark.createDataFrame([], schema)

    def location(self, table: str, layer: str = "gold") -> str | None:
        """Path of the table's current version; None if it has none in this warehouse."""
        if not self.exists(table, layer):
            return None
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(table, layer)}").collect()
        for r in rows:
            if r[0] in ("Location", "View Text"):
                path = r[1].split("`")[1] if r[0] == "View Text" else r[1]
                # The names may still point at the tables of another warehouse.
                return path if f"{_plain(self.root)}/" in _plain(path) else None
        return None

    # -- writing -----------------------------------------------------------
    def stage(self, df: DataFrame, table: str, layer: str = "gold") -> str:
        """Write ``df`` as a new, not yet visible version of ``table``."""
        path = self.new_version_path(table, layer)
        if table == FACT_TABLE:
            return write_version(df, path, self.fact_buckets)
        df.write.mode("errorifexists").parquet(path)
        return path

    def stage_changed_parts(self, facts: DataFrame, version: str, changed: Iterable[int]) -> str:
        """Write the ``changed`` parts of a fact table version, given whole, and return the next version."""
        others = {part: folder for part, folder in parts_of(version).items() if part not in set(changed)}
        return write_version(facts, self.new_version_path(FACT_TABLE), buckets_of(version), others)

    def publish(self, versions: Mapping[str, str], layer: str = "gold") -> None:
        """Point each table at its new version folder, creating the entry if missing."""
        if not self._has_namespaces:
            self.ensure_namespaces()
        for table, path in versions.items():
            name = self.qualified(table, layer)
            escaped = path.replace("'", "\\'")
            if table in (FACT_TABLE, SILVER_TABLE):
                self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{path}`")
            elif self.spark.catalog.tableExists(name):
                self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{escaped}'")
                self.spark.sql(f"REFRESH TABLE {name}")
            else:
                self.spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{escaped}'")

    def replace(self, df: DataFrame, table: str, layer: str = "gold") -> str:
        """Write a new version of ``table`` and make it the current one."""
        path = self.stage(df, table, layer)
        self.publish({table: path}, layer)
        return path
