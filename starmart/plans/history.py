"""Table copies and table history.

* ``clone_table``  an independent copy of a table's current rows.
* ``History``      earlier states of a table, readable by time:
  ``snapshot`` records the current rows under a time stamp, ``as_of`` reads
  the state at a time (within retention), ``expire`` drops states older
  than the retention period but keeps the one in force at the cutoff.

A history is a folder with three append-only parts:

* ``data/``    the rows of every snapshot, partitioned by ``snapshot_us``
  (epoch microseconds) and ``take``, so reading one state prunes to one
  partition; a snapshot written again under its stamp is a new take, and only
  the latest listed take counts;
* ``stamps/``  one row per take (stamp, take and row count), appended only
  after the snapshot's rows are committed, so a half-written snapshot is
  never listed; an empty snapshot is listed too;
* ``expired/`` stamps that expiry removed.

Expiry deletes the files of expired snapshots and their stamps if this very
``History`` object wrote them. Those of earlier runs are only listed as
expired, and no read reaches them; lifecycle rules of the storage can reclaim
them.

Times are always arguments, so results are repeatable.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.operators.mart import nation_dim
from starmart.plans.view_sql import with_mart
from starmart.session import file_system, fresh_root, path_exists
from starmart.sources.tables import read_core_view
from starmart.sources.warehouse import Warehouse

STAMPS_SCHEMA = T.StructType([
    T.StructField("snapshot_us", T.LongType(), False),
    T.StructField("take", T.LongType(), False),
    T.StructField("rows", T.LongType(), False),
])
EXPIRED_SCHEMA = T.StructType([T.StructField("snapshot_us", T.LongType(), False)])


def _us(t: dt.datetime) -> int:
    """Epoch microseconds of a time stamp without time zone."""
    return (t - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)


def _stamp_col(c: str = "snapshot_us"):
    return F.timestamp_micros(F.col(c))


def clone_table(wh: Warehouse, layer: str, source: str, target: str) -> DataFrame:
    """Create or replace ``target`` as a copy of ``source``'s current rows.
    The copy is written out, so later changes to either do not reach the
    other."""
    wh.replace({(layer, target): wh.read(layer, source)})
    return wh.read(layer, target)


class History:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.written: dict[tuple[int, int], list[str]] = {}  # folders of the takes written here

    def _read(self, part: str, schema: T.StructType) -> DataFrame:
        path = f"{self.path}/{part}"
        if not path_exists(self.spark, path.removesuffix("/*")):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def live_stamps(self) -> DataFrame:
        """(snapshot_us, take, rows) of every listed, unexpired snapshot."""
        latest = self._read("stamps/*", STAMPS_SCHEMA).groupBy("snapshot_us").agg(
            F.max("take").alias("take"), F.max_by("rows", "take").alias("rows"))
        return latest.join(self._read("expired", EXPIRED_SCHEMA), "snapshot_us", "left_anti")

    def _data(self, schema: T.StructType) -> DataFrame:
        places = [T.StructField(c, T.LongType()) for c in ("snapshot_us", "take")]
        return self._read("data", T.StructType(schema.fields + places))

    def snapshot(self, df: DataFrame, now: dt.datetime) -> int:
        """Append ``df``'s rows under stamp ``now``, then list the stamp. A
        repeated stamp, as a retry after a failure makes, replaces the earlier state.
        Returns the number of rows recorded."""
        us, take = _us(now), time.time_ns()
        obs = Observation(f"snapshot_{take}")
        (df.withColumn("snapshot_us", F.lit(us)).withColumn("take", F.lit(take)).observe(obs, F.count(F.lit(1)).alias("rows"))
         .write.mode("append").partitionBy("snapshot_us", "take").parquet(f"{self.path}/data"))
        rows = int(obs.get["rows"])
        stamp = f"{self.path}/stamps/{take}"
        self.spark.createDataFrame([(us, take, rows)], STAMPS_SCHEMA).coalesce(1).write.parquet(stamp)
        self.written[us, take] = [stamp, f"{self.path}/data/snapshot_us={us}/take={take}"]
        return rows

    def rows(self, schema: T.StructType) -> DataFrame:
        """Every live snapshot's rows: snapshot_at plus the table's columns."""
        live = self._data(schema).join(self.live_stamps(), ["snapshot_us", "take"], "left_semi")
        return live.select(_stamp_col().alias("snapshot_at"), *schema.fieldNames())

    def as_of(self, schema: T.StructType, now: dt.datetime, offset_s: float = -300, retention_days: float = 3) -> DataFrame:
        """The rows of the newest snapshot with stamp <= now + offset_s.
        Fails if that time is before the first snapshot or outside retention."""
        target = now + dt.timedelta(seconds=offset_s)
        if target < now - dt.timedelta(days=retention_days):
            raise ValueError(f"{target} is outside the retention of {retention_days} days before {now}")
        stamps = self.live_stamps()
        pick = stamps.where(F.col("snapshot_us") <= _us(target)).orderBy(F.desc("snapshot_us")).first()
        if pick is None:
            raise ValueError(f"no snapshot at or before {target}")
        wanted = (F.col("snapshot_us") == pick["snapshot_us"]) & (F.col("take") == pick["take"])
        return self._data(schema).where(wanted).select(*schema.fieldNames())

    def expire(self, now: dt.datetime, days: float = 3) -> DataFrame:
        """Expire snapshots older than ``now - days`` except the newest one
        at or before that cutoff; returns the kept snapshots (snapshot_at,
        rows). The stamp goes before the rows, so that a listed snapshot can
        always be read."""
        cutoff = _us(now - dt.timedelta(days=days))
        stamps = self.live_stamps()
        at_cutoff = stamps.where(F.col("snapshot_us") <= cutoff).agg(F.max("snapshot_us").alias("keep"))
        doomed = stamps.join(at_cutoff, F.col("snapshot_us") < F.col("keep")).select("snapshot_us")
        gone = {r["snapshot_us"] for r in doomed.collect()}
        own = [take for take in self.written if take[0] in gone]
        doomed.coalesce(1).write.mode("append").parquet(f"{self.path}/expired")
        for take in own:
            for folder in self.written.pop(take):
                fs, path = file_system(self.spark, folder)
                fs.delete(path(folder), True)
        return self.kept()

    def kept(self) -> DataFrame:
        return self.live_stamps().select(_stamp_col().alias("snapshot_at"), "rows")


# ---------------------------------------------------------------- jobs
DEFAULT_NOW = dt.datetime(2026, 1, 10)


def _nation_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    core = read_core_view(spark, tables_dir, ("nation", "region"))
    return nation_dim(core["nation"], core["region"])


def clone_table_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Write nation_dim, then clone it to nation_dim_clone; the clone's rows."""
    wh = Warehouse(spark, root or fresh_root(spark))
    wh.replace({("mart", "nation_dim"): _nation_dim(spark, tables_dir)})
    return clone_table(wh, "mart", "nation_dim", "nation_dim_clone")


def snapshot_table_job(spark: SparkSession, tables_dir: str, root: str | None = None,
                       now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Record nation_dim in an empty history at ``now``; the history's rows."""
    nd = _nation_dim(spark, tables_dir)
    h = History(spark, root or fresh_root(spark, "history"))
    h.snapshot(nd, now)
    return h.rows(nd.schema)


# ---------------------------------------------------------------- SQL checks
CLONE_TABLE_SQL = with_mart("SELECT * FROM nation_dim")
SNAPSHOT_TABLE_SQL = with_mart("SELECT TIMESTAMP '2026-01-10 00:00:00' AS snapshot_at, * FROM nation_dim")
