"""The scheduled refresh: every half hour the standing loads take what has been
delivered since the last run, and the mart is rebuilt from all of core.

A run adds to core and never resets it. Which files are handled is saved with
the warehouse, so each run goes on from the one before, also after a restart.
If the mart cannot be rebuilt, because a line's order is still on its way for
instance, the mart keeps its contents and the next run tries again.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import schemas
from starmart.plans.load import reload_mart
from starmart.session import fresh_root
from starmart.sources.stage import read_stage_lines
from starmart.sources.warehouse import Warehouse
from starmart.streaming.pipes import drain, land, stage_paths

INTERVAL = dt.timedelta(minutes=30)
log = logging.getLogger(__name__)


def run_times(lines: DataFrame, interval: dt.timedelta = INTERVAL) -> list[dt.datetime]:
    """The runs that the deliveries belong to: each to the first full
    ``interval`` at or after its arrival."""
    start = F.lit("1970-01-01").cast("timestamp_ntz")
    seconds = F.unix_micros(F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.col("arrived_at")).cast("timestamp")) / 1_000_000
    step = int(interval.total_seconds())
    run_at: Column = start + F.make_dt_interval(secs=(F.ceil(seconds / step) * step).cast("decimal(18,6)"))
    return [r[0] for r in lines.select(run_at.alias("run_at")).distinct().orderBy("run_at").collect()]


def refresh_once(wh: Warehouse, lines: DataFrame, run: int = 1) -> bool:
    """One run over newly delivered lines. Returns whether the mart was rebuilt."""
    landing, checkpoint = stage_paths(wh.root)
    land(lines, landing)
    drain(wh.spark, wh, landing, checkpoint, run)
    try:
        reload_mart(wh)
    except PySparkException as e:
        log.warning("the mart keeps its contents: %s", str(e).splitlines()[0])
        return False
    return True


def refresh_on_schedule(wh: Warehouse, lines: DataFrame, interval: dt.timedelta = INTERVAL) -> DataFrame:
    """All runs over a stream of deliveries, in order. One row per run and
    table: run_at, layer, table_name and the table's rows after the run."""
    found, before = [], None
    for run, run_at in enumerate(run_times(lines, interval), 1):
        new = lines.where(F.col("arrived_at") <= F.lit(run_at))
        refresh_once(wh, new if before is None else new.where(F.col("arrived_at") > F.lit(before)), run)
        rows = wh.current_rows()
        found += [(run_at, layer, t, rows.get((layer, t), 0)) for layer, tables in schemas.LAYERS.items() for t in tables]
        before = run_at
    return wh.spark.createDataFrame(found, "run_at timestamp_ntz, layer string, table_name string, rows bigint")


def refresh_on_schedule_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    wh = Warehouse(spark, root or fresh_root(spark))
    return refresh_on_schedule(wh, read_stage_lines(spark, tables_dir, "h_stage_deliveries"))
