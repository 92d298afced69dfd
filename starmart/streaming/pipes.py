"""Standing loads ("pipes") that append each newly delivered staged file to its
core table exactly once.

Deliveries land in a folder as Parquet files of stage lines (file_name,
line_no, line, arrived_at), one sub-folder per core table chosen by the
table's load pattern; raw exports and unmatched names are not landed. One
Structured Streaming query serves the loads of all tables. Its checkpoint
remembers which landed files were read, so a restart takes only new ones.

Per micro-batch (``foreachBatch``):

1. The files in the batch are listed and compared with those handled before:
   the first delivery of each name is taken, and a later one is ignored even if
   its lines differ. Lines of a delivery land in order, perhaps in several
   steps; each record keeps the last line taken, and only later lines of that
   same delivery are added.
2. Every line is bound and validated as the bulk load does. A file with any
   bad line appends nothing, and the others go on.
3. The good files' rows and one record per handled file are written to new
   folders and published in **one** manifest append. A batch retried after a
   failure finds its records published and does nothing, and an attempt that
   failed half-way left only unpublished folders, so no row loads twice.

Only the list of files passes through the driver, as it does in the streaming
source itself. Lines are neither shuffled nor kept between the two steps.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from starmart import schemas
from starmart.operators.conform import bind, checked
from starmart.plans.load import reload_mart
from starmart.plans.stage_sql import REFRESH_ROWS_SQL, RELOAD_CORE_ROWS_SQL, pattern_sql
from starmart.session import fresh_root, path_exists
from starmart.sources import stage as st
from starmart.sources.warehouse import Warehouse, Written, new_version

HANDLED_SCHEMA = ("table_name string, file_name string, rows bigint, arrived_at timestamp_ntz, run bigint, "
                  "batch_id bigint, progress string, last_line bigint")
# The last line of a rejected file: no further line of it is taken.
REJECTED = 1 << 62
LINES_SCHEMA = "file_name string, line_no bigint, line string, arrived_at timestamp_ntz, table string"


def land(lines: DataFrame, landing: str) -> None:
    """Deliver stage lines into the landing folder, one sub-folder per core
    table by load pattern (one write for all tables); raw exports and
    unmatched names stay out."""
    picked = lines.where(st.in_area("stage")).withColumn("table", st.core_table_of()).where("table is not null")
    (picked.select("file_name", "line_no", "line", "arrived_at", "table")
     .write.mode("append").partitionBy("table").parquet(landing))


def handled(wh: Warehouse) -> DataFrame:
    """The records of all handled files, one for each step that a file came in."""
    paths = wh.current_paths("pipes", "handled")
    return wh.spark.read.schema(HANDLED_SCHEMA).parquet(*paths) if paths else wh.spark.createDataFrame([], HANDLED_SCHEMA)


def new_files(batch: DataFrame, done: DataFrame) -> DataFrame:
    """Of every file name in a batch the delivery that counts, its last line
    here, and how many lines of it were taken before."""
    known = done.groupBy("table_name", "file_name").agg(F.min("arrived_at").alias("known_at"), F.max("last_line").alias("taken"))
    here = batch.groupBy(F.col("table").alias("table_name"), "file_name", "arrived_at").agg(F.max("line_no").alias("last_line"))
    first = F.coalesce("known_at", F.min("arrived_at").over(Window.partitionBy("table_name", "file_name")))
    return here.join(known, ["table_name", "file_name"], "left").withColumn("first_at", first).where(
        "arrived_at = first_at and last_line > coalesce(taken, 0)").select(
        "table_name", "file_name", "arrived_at", "last_line", F.coalesce("taken", F.lit(0)).alias("taken"))


def append_files(wh: Warehouse, batch: DataFrame, table: str, files: list[Row]) -> tuple[Written | None, dict[str, int]]:
    """Write the good ones of a table's new files as an unpublished version.
    Returns it with the rows of each good file."""
    names = wh.spark.createDataFrame([(f["file_name"], f["arrived_at"], f["taken"]) for f in files],
                                     "file_name string, arrived_at timestamp_ntz, taken bigint")
    lines = batch.where((F.col("table") == table) & (F.col("line_no") > 1)).join(F.broadcast(names), ["file_name", "arrived_at"])
    typed = bind(lines.where("line_no > taken").select("file_name", st.split_fields("line", st.STAGE_SEP).alias("fields")),
                 table, keep=("file_name",))
    found = typed.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows"), F.count("_reason").alias("bad")).collect()
    bad = {r["file_name"] for r in found if r["bad"]}
    rows = {f["file_name"]: 0 for f in files if f["file_name"] not in bad} | {r["file_name"]: r["rows"] for r in found if not r["bad"]}
    if not any(rows.values()):
        return None, rows
    if bad:
        typed = typed.join(F.broadcast(wh.spark.createDataFrame([(n,) for n in bad], "file_name string")), "file_name", "left_anti")
    return wh.write(checked(typed, "core", table), "core", table, mode="append"), rows


def load_batch(wh: Warehouse, batch: DataFrame, batch_id: int, progress: str, run: int) -> None:
    """Append the new files of one micro-batch to their core tables."""
    done = handled(wh)
    # Batch numbers start anew with each checkpoint.
    if not done.where((F.col("batch_id") == batch_id) & (F.col("progress") == progress)).isEmpty():
        return
    files: dict[str, list[Row]] = {}
    for f in new_files(batch, done).collect():
        files.setdefault(f["table_name"], []).append(f)
    if not files:
        return
    with ThreadPoolExecutor(max_workers=4) as pool:
        appended = dict(zip(files, pool.map(lambda t: append_files(wh, batch, t, files[t]), files)))
    records = [(t, f["file_name"], appended[t][1].get(f["file_name"], 0), f["arrived_at"], run, batch_id, progress,
                f["last_line"] if f["file_name"] in appended[t][1] else REJECTED) for t in files for f in files[t]]
    marks = wh.write(wh.spark.createDataFrame(records, HANDLED_SCHEMA).coalesce(1), "pipes", "handled", mode="append")
    wh.publish([*(written for written, _ in appended.values() if written), marks])


def drain(spark: SparkSession, wh: Warehouse, landing: str, checkpoint: str, run: int = 1,
          tables: Iterable[str] = schemas.CORE_LOAD_ORDER) -> None:
    """Run the standing loads of the given tables over what has landed since
    their last run, and wait until they have finished."""
    tables = sorted(tables)
    if not path_exists(spark, landing):
        spark.createDataFrame([], LINES_SCHEMA).write.partitionBy("table").parquet(landing)
    progress = f"{checkpoint.rstrip('/')}/{'all' if set(tables) == set(schemas.CORE) else '-'.join(tables)}"
    stream = spark.readStream.schema(LINES_SCHEMA).parquet(landing).where(F.col("table").isin(tables))
    query = (
        stream.writeStream.foreachBatch(lambda batch, batch_id: load_batch(wh, batch, batch_id, progress, run))
        .option("checkpointLocation", progress).trigger(availableNow=True).start())
    query.awaitTermination()


def handled_files(wh: Warehouse, tables: Iterable[str] = schemas.CORE_LOAD_ORDER) -> DataFrame:
    """One row per handled file of every load: table_name, file_name, rows,
    arrived_at, run."""
    return handled(wh).where(F.col("table_name").isin(list(tables))).groupBy("table_name", "file_name").agg(
        F.sum("rows").alias("rows"), F.min("arrived_at").alias("arrived_at"), F.min("run").alias("run"))


def reset_core(wh: Warehouse) -> None:
    """Replace every core table with an empty one and forget which files were
    handled, together."""
    empty = {("core", t): wh.spark.createDataFrame([], schemas.struct("core", t)) for t in schemas.CORE}
    wh.replace({**empty, ("pipes", "handled"): wh.spark.createDataFrame([], HANDLED_SCHEMA)})


def stage_paths(root: str) -> tuple[str, str]:
    """Landing and checkpoint folders of a warehouse root, the same on every call."""
    return f"{root}/landing", f"{root}/_pipe_checkpoints"


# ---------------------------------------------------------------- jobs
DEFAULT_STOP = dt.datetime(2026, 1, 26)


def pipe_ingest_stage_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Land every staged delivery, drain the eight loads; the handled files."""
    wh = Warehouse(spark, root or fresh_root(spark))
    landing, checkpoint = stage_paths(wh.root)
    land(st.read_stage_lines(spark, tables_dir), landing)
    drain(spark, wh, landing, checkpoint, run=1)
    return handled_files(wh).drop("run")


def pipe_resume_job(spark: SparkSession, tables_dir: str, root: str | None = None,
                    stop_at: dt.datetime = DEFAULT_STOP) -> DataFrame:
    """Session 1 drains deliveries up to ``stop_at`` and stops; session 2
    restarts from the saved progress and drains the rest; a third restart
    finds nothing new. The handled files with the session that loaded them."""
    wh = Warehouse(spark, root or fresh_root(spark))
    landing, checkpoint = stage_paths(wh.root)
    lines = st.read_stage_lines(spark, tables_dir)
    stop = F.lit(stop_at.isoformat(sep=" ")).cast("timestamp_ntz")
    land(lines.where(F.col("arrived_at") <= stop), landing)
    drain(spark, wh, landing, checkpoint, run=1)
    land(lines.where(F.col("arrived_at") > stop), landing)
    drain(spark, wh, landing, checkpoint, run=2)
    drain(spark, wh, landing, checkpoint, run=3)
    return handled_files(wh)


def reload_core_via_pipes(spark: SparkSession, wh: Warehouse, lines: DataFrame) -> DataFrame:
    """Reset core, then refill it by draining all eight loads from the start
    of the stage with fresh progress; rows per core table."""
    reset_core(wh)
    landing, checkpoint = (f"{p}-{new_version()}" for p in stage_paths(wh.root))
    land(lines, landing)
    drain(spark, wh, landing, checkpoint, run=1)
    rows = wh.current_rows()
    return spark.createDataFrame([(t, rows["core", t]) for t in schemas.CORE_LOAD_ORDER], "table_name string, rows bigint")


def reload_core_via_pipes_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    wh = Warehouse(spark, root or fresh_root(spark))
    return reload_core_via_pipes(spark, wh, st.read_stage_lines(spark, tables_dir))


def refresh_warehouse_via_pipes_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Refill core through the standing loads, then rebuild the mart."""
    wh = Warehouse(spark, root or fresh_root(spark))
    core = reload_core_via_pipes(spark, wh, st.read_stage_lines(spark, tables_dir))
    mart = wh.row_counts(reload_mart(wh), with_layer=True)
    return core.select(F.lit("core").alias("layer"), "table_name", "rows").unionByName(mart)


# ---------------------------------------------------------------- SQL checks
def _handled_sql(stop: str | None) -> str:
    parts = []
    for table, pattern in schemas.LOAD_PATTERNS.items():
        rx = pattern_sql(pattern)
        where = f"regexp_matches(file_name, '(^|/)stage/') AND regexp_matches(regexp_extract(file_name, '([^/]*)$', 1), '{rx}')"
        first = f"(SELECT file_name, min(arrived_at) AS arrived_at FROM h_stage_files WHERE {where} GROUP BY file_name)"
        run = (f", CAST(CASE WHEN d.arrived_at <= TIMESTAMP '{stop}' THEN 1 ELSE 2 END AS BIGINT) AS run" if stop else "")
        parts.append(
            f"SELECT '{table}' AS table_name, d.file_name, CAST(count(*) FILTER (WHERE s.line_no > 1) AS BIGINT) AS rows,"
            f" d.arrived_at{run} FROM {first} d JOIN h_stage_files s ON s.file_name = d.file_name"
            f" AND s.arrived_at = d.arrived_at GROUP BY d.file_name, d.arrived_at")
    return " UNION ALL ".join(parts)


PIPE_INGEST_STAGE_SQL = _handled_sql(None)
PIPE_RESUME_SQL = _handled_sql("2026-01-26 00:00:00")
RELOAD_CORE_VIA_PIPES_SQL = RELOAD_CORE_ROWS_SQL
REFRESH_WAREHOUSE_VIA_PIPES_SQL = REFRESH_ROWS_SQL
