"""A warehouse of Parquet tables under one root folder, replaced atomically.

Each table write goes to a new version folder ``<root>/<layer>/<table>/<version>``
that no reader looks at yet. A write is *published* by adding one small
folder to the manifest ``<root>/_manifest`` naming the new versions; several
tables published together appear in one such folder, committed by one job,
so readers see all of them or none. Each publish has its own folder, so
concurrent writers (such as standing loads) never share temporary files.
A failed write is never published, and the previous version stays current.
A table's contents are its latest replacing version plus the versions
appended after it. Earlier versions are kept, never removed here.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart import schemas
from starmart.session import path_exists

MANIFEST_SCHEMA = T.StructType([
    T.StructField("layer", T.StringType(), False),
    T.StructField("table_name", T.StringType(), False),
    T.StructField("version", T.StringType(), False),
    T.StructField("path", T.StringType(), False),
    T.StructField("rows", T.LongType(), False),
    T.StructField("mode", T.StringType(), False),
    T.StructField("published_at", T.TimestampType(), False),
])


@dataclass(frozen=True)
class Written:
    layer: str
    table: str
    version: str
    path: str
    rows: int
    mode: str = "replace"


def new_version() -> str:
    """Sortable version id: nanosecond clock plus a random suffix."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/_manifest"

    def _manifest(self) -> DataFrame | None:
        if not path_exists(self.spark, self.manifest_path):
            return None
        return self.spark.read.schema(MANIFEST_SCHEMA).parquet(f"{self.manifest_path}/*")

    def _current(self) -> DataFrame | None:
        """Manifest rows of the versions that make up every table now: its
        latest replacing version and those appended after it."""
        m = self._manifest()
        if m is None:
            return None
        placed = m.withColumn("at", F.struct("published_at", "version"))
        replaced = F.max(F.when(F.col("mode") == "replace", F.col("at"))).over(Window.partitionBy("layer", "table_name"))
        return placed.withColumn("since", replaced).where("since is null or at >= since")

    def current_paths(self, layer: str, table: str) -> list[str]:
        """Folders holding a table's current rows: its latest replacing
        version and every version appended after it (oldest first)."""
        current = self._current()
        if current is None:
            return []
        of_table = current.where((F.col("layer") == layer) & (F.col("table_name") == table))
        return [r["path"] for r in of_table.select("path", "at").orderBy("at").collect()]

    def current_rows(self) -> dict[tuple[str, str], int]:
        """Row count of every published table, as written, without reading any."""
        current = self._current()
        if current is None:
            return {}
        sizes = current.groupBy("layer", "table_name").agg(F.sum("rows").alias("rows"))
        return {(r["layer"], r["table_name"]): r["rows"] for r in sizes.collect()}

    def read(self, layer: str, table: str) -> DataFrame:
        """Current contents of a table; an unpublished table reads as empty."""
        paths = self.current_paths(layer, table)
        schema = schemas.struct(layer, table) if table in schemas.LAYERS.get(layer, {}) else None
        if not paths:
            if schema is None:
                raise KeyError(f"{layer}.{table} has never been published")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.option("recursiveFileLookup", "true")
        return (reader.schema(schema) if schema is not None else reader).parquet(*paths)

    def write(self, df: DataFrame, layer: str, table: str, mode: str = "replace", folders: list[str] | None = None) -> Written:
        """Write a new, unpublished version (``replace`` or ``append``);
        returns it with its row count, counted in the same pass as the write.
        ``folders`` names helper columns that are not stored: rows with
        different values of them go to different files."""
        version = new_version()
        path = f"{self.root}/{layer}/{table}/{version}"
        obs = Observation(f"rows_{layer}_{table}_{version[-8:]}")
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").option(
            "compression", "zstd").partitionBy(*folders or []).parquet(path)
        return Written(layer, table, version, path, int(obs.get["rows"]), mode)

    def publish(self, written: list[Written]) -> None:
        """Make the given versions current, all together."""
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        rows = [(w.layer, w.table, w.version, w.path, w.rows, w.mode, now) for w in written]
        folder = f"{self.manifest_path}/{new_version()}"
        self.spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1).write.mode("errorifexists").parquet(folder)

    def replace(self, tables: dict[tuple[str, str], DataFrame], mode: str = "replace",
                parallel: int = 4) -> list[Written]:
        """Write every table, then publish them together. If any write fails,
        nothing is published and every table keeps its current contents.
        Up to ``parallel`` tables are written at once, as concurrent Spark
        jobs sharing the cluster."""
        items = list(tables.items())
        if len(items) == 1 or parallel <= 1:
            written = [self.write(df, layer, table, mode) for (layer, table), df in items]
        else:
            with ThreadPoolExecutor(max_workers=min(parallel, len(items))) as pool:
                futures = [pool.submit(self.write, df, layer, table, mode) for (layer, table), df in items]
                written = [f.result() for f in futures]
        self.publish(written)
        return written

    def row_counts(self, written: list[Written], with_layer: bool = False) -> DataFrame:
        """(table_name, rows) or (layer, table_name, rows) of written versions."""
        if with_layer:
            return self.spark.createDataFrame(
                [(w.layer, w.table, w.rows) for w in written], "layer string, table_name string, rows bigint")
        return self.spark.createDataFrame([(w.table, w.rows) for w in written], "table_name string, rows bigint")
