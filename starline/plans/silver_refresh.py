"""Landing waiting files so that bronze and silver hold each of them exactly once.

A landing writes the good rows of its files to new folders of bronze and silver and the
bad lines to one of the quarantine.  Last, it records its files and folder.  Only recorded
folders count, so a landing that stopped half-way leaves nothing behind that is read, and
its files are still waiting.  Earlier folders are never written again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starline.operators.lookup import broadcast_if_bounded
from starline.plans.landing_jobs import LANDED_AND_BRONZE_ROWS_SQL
from starline.plans.silver import build_silver
from starline.plans.star_sql import CATEGORY, RPU
from starline.schema import BRONZE_COLUMNS, BRONZE_SCHEMA, SENDER_COLUMNS, SILVER_COLUMNS, SILVER_TABLE
from starline.session import run_root
from starline.sources.landing import bad_lines, manifest_batches, parse_landing_lines
from starline.sources.parts import version_of
from starline.sources.tables import read_if_written, read_source
from starline.sources.warehouse import Warehouse

_RECORD = "source_file string, batch_id long, landed_at timestamp_ntz, folder string"


class LandingZone:
    """What has landed in a warehouse: its bronze rows, quarantined lines and the record of its files."""

    def __init__(self, wh: Warehouse):
        self.wh = wh
        self.bronze, self.quarantine, self.record = (f"{wh.root}/{p}" for p in ("bronze/carsales", "quarantine/landing_lines", "_landed"))
        self.silver = f"{wh.root}/silver/{SILVER_TABLE}"

    def files(self) -> DataFrame:
        """The files landed so far with their batch and folder."""
        return read_if_written(self.wh.spark, self.record, _RECORD)

    def folders(self) -> list[str]:
        return sorted(r[0] for r in self.files().select("folder").distinct().collect())

    def rows(self) -> DataFrame:
        """The bronze rows of all files landed so far."""
        folders = self.folders()
        if not folders:
            return self.wh.spark.createDataFrame([], BRONZE_SCHEMA)
        return self.wh.spark.read.parquet(version_of(self.bronze, folders)).select(*BRONZE_COLUMNS)

    def waiting(self, lines: DataFrame, manifest: DataFrame) -> DataFrame:
        """Files registered as landed that have lines and are not recorded yet."""
        present = lines.select(F.col("file_name").alias("source_file")).distinct()
        return (manifest_batches(manifest).filter("status = 'landed'").join(present, "source_file", "left_semi")
                .join(self.files(), "source_file", "left_anti").select("source_file", "batch_id", "landed_at"))

    def land(self, lines: DataFrame, manifest: DataFrame) -> None:
        """Add the waiting files to bronze, silver and the quarantine, then record them."""
        waiting = self.waiting(lines, manifest).checkpoint()
        if waiting.isEmpty():
            return
        folder, spark = f"l-{uuid.uuid4().hex}", self.wh.spark
        files = broadcast_if_bounded(waiting)
        file = F.col("file_name") == F.col("source_file")
        parsed = parse_landing_lines(lines.join(files, file, "left_semi")).checkpoint()
        good = parsed.filter("reason IS NULL").join(files, file).select(*SENDER_COLUMNS, "batch_id", F.col("landed_at").alias("ingested_at"))
        good.write.parquet(f"{self.bronze}/{folder}")
        build_silver(spark.read.parquet(f"{self.bronze}/{folder}")).write.parquet(f"{self.silver}/{folder}")
        bad_lines(parsed).write.parquet(f"{self.quarantine}/{folder}")
        waiting.withColumn("folder", F.lit(folder)).coalesce(1).write.mode("append").parquet(self.record)


def refresh_silver(wh: Warehouse, lines: DataFrame, manifest: DataFrame) -> str:
    """Land the waiting files and add them to the stored silver table; returns its path.

    The path, like the table, reads back silver's earlier rows, untouched, and one row for
    each good line.  A second run over the same files and manifest adds nothing, and a run
    after one that stopped at any point completes it.
    """
    zone = LandingZone(wh)
    zone.land(lines, manifest)
    current = wh.location(SILVER_TABLE, "silver")
    names = current.rsplit("/", 1)[1].strip("{}").split(",")
    path = version_of(zone.silver, {*names, *zone.folders()})
    wh.publish({SILVER_TABLE: path}, "silver")
    return path


def land_and_refresh_silver_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver of all bronze rows once the waiting landing files have been added."""
    wh = Warehouse.for_run(spark, run_root(spark, "refresh"))
    wh.replace(build_silver(read_source(spark, data_dir, "bronze_car_sales")), SILVER_TABLE, "silver")
    path = refresh_silver(wh, read_source(spark, data_dir, "landing_sales_csv"), read_source(spark, data_dir, "sales_batches"))
    return spark.read.parquet(path).select(*SILVER_COLUMNS)


LAND_AND_REFRESH_SILVER_SQL = f"""
SELECT {", ".join(f'"{c}"' for c in BRONZE_COLUMNS)}, {CATEGORY} AS model_category, {RPU} AS RevPerUnit
FROM {LANDED_AND_BRONZE_ROWS_SQL}
"""
