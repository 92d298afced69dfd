"""Loading the warehouse: stage -> core -> mart.

* ``copy_into``     appends the staged files of one table, all lines or none.
* ``load_table``    replaces one core table from the stage.
* ``reload_core``   replaces all eight core tables together, in one pass over the stage.
* ``load_folder``   the same, from a folder of delivered files.
* ``reload_mart``   rebuilds the four mart tables from core, together.
* ``refresh``       reload_core, then (only if it succeeded) reload_mart.

Every write validates in the same pass (``starmart.operators.conform``), so a
bad line fails the job and nothing is published; readers keep the previous
tables. A staged file name is loaded from its latest delivery only.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import schemas
from starmart.functions.text import split_fields
from starmart.operators.conform import bind, checked
from starmart.operators.mart import BUILDERS, NEEDS
from starmart.plans.stage_sql import REFRESH_ROWS_SQL, RELOAD_CORE_ROWS_SQL, load_sql
from starmart.plans.view_sql import with_mart
from starmart.session import file_system, fresh_root
from starmart.sources.files import read_delivered_files
from starmart.sources.stage import STAGE_SEP, core_table_of, in_area, latest_lines, read_stage_lines, stage_rows
from starmart.sources.tables import read_core_view
from starmart.sources.warehouse import Warehouse, Written, new_version


def checked_stage_table(lines: DataFrame, table: str, pattern: str | None = None, pivot: int = 70) -> DataFrame:
    """The typed rows of a table's staged files, failing the job on the first bad line."""
    return checked_rows(stage_rows(lines, pattern or schemas.LOAD_PATTERNS[table]), table, pivot)


def checked_rows(rows: DataFrame, table: str, pivot: int = 70) -> DataFrame:
    """Typed rows from (file_name, line_no, fields), failing on the first bad line."""
    typed = bind(rows, table, keep=("file_name", "line_no"), pivot=pivot)
    where = F.concat(F.col("file_name"), F.lit(":"), F.col("line_no").cast("string"))
    return checked(typed, "core", table, reason=F.col("_reason"), what=where)


def copy_into(wh: Warehouse, lines: DataFrame, table: str = "orders", pattern: str | None = None) -> Written:
    """Append the staged files of a table; any bad line fails the call and
    nothing is appended. Returns the appended version with its row count."""
    return wh.replace({("core", table): checked_stage_table(lines, table, pattern)}, mode="append")[0]


def load_table(wh: Warehouse, lines: DataFrame, table: str, pattern: str | None = None) -> Written:
    """Replace one core table with its staged rows."""
    return wh.replace({("core", table): checked_stage_table(lines, table, pattern)})[0]


@contextmanager
def dealt_lines(wh: Warehouse, lines: DataFrame) -> Iterator[DataFrame]:
    """The latest delivery of every file that a load asks for, dealt to the
    core tables in one pass: (file_name, line_no, line, arrived_at, table).
    The rows are partitioned by table, for as long as the context lasts."""
    path = f"{wh.root}/dealt/{new_version()}"
    asked = lines.withColumn("table", core_table_of()).where("table is not null")
    latest_lines(asked).select("file_name", "line_no", "line", "arrived_at", "table").write.partitionBy("table").parquet(path)
    try:
        yield wh.spark.read.schema("file_name string, line_no bigint, line string, arrived_at timestamp_ntz, table string").parquet(path)
    finally:
        fs, as_path = file_system(wh.spark, path)
        fs.delete(as_path(path), True)


def dealt_tables(dealt: DataFrame) -> dict[tuple[str, str], DataFrame]:
    """The eight core tables from dealt lines, failing on the first bad line."""
    def table(name: str) -> DataFrame:
        data = dealt.where((F.col("table") == name) & (F.col("line_no") > 1))
        return checked_rows(data.select("file_name", "line_no", split_fields("line", STAGE_SEP).alias("fields")), name)

    return {("core", t): table(t) for t in schemas.CORE_LOAD_ORDER}


def reload_core(wh: Warehouse, lines: DataFrame) -> list[Written]:
    """Replace all eight core tables from the stage; all or none."""
    with dealt_lines(wh, lines.where(in_area("stage"))) as dealt:
        return wh.replace(dealt_tables(dealt))


def load_folder(wh: Warehouse, folder: str) -> DataFrame:
    """Replace all eight core tables from a folder of delivered CSV files, at
    any depth; all or none. Files that match no load pattern are ignored.

    Returns one row per loaded file: table_name, file_name, rows (without the
    header) and arrived_at, its modification time. The warehouse keeps this
    list as ``loads.files``, published together with the tables."""
    with dealt_lines(wh, read_delivered_files(wh.spark, folder)) as dealt:
        files = dealt.groupBy(F.col("table").alias("table_name"), "file_name").agg(
            F.count_if(F.col("line_no") > 1).alias("rows"), F.max("arrived_at").alias("arrived_at"))
        wh.replace({**dealt_tables(dealt), ("loads", "files"): files})
    return wh.read("loads", "files")


def build_mart_tables(core: Mapping[str, DataFrame]) -> dict[tuple[str, str], DataFrame]:
    """The mart tables that can be built from the given core tables, all four
    from all eight, each checked on write."""
    return {("mart", t): checked(BUILDERS[t](core), "mart", t) for t in schemas.MART_BUILD_ORDER if NEEDS[t] <= core.keys()}


def reload_mart(wh: Warehouse, core: Mapping[str, DataFrame] | None = None) -> list[Written]:
    """Rebuild the four mart tables from core (by default, the warehouse's
    current core tables); all or none."""
    core = core or {t: wh.read("core", t) for t in schemas.CORE}
    return wh.replace(build_mart_tables(core))


def refresh(wh: Warehouse, lines: DataFrame) -> list[Written]:
    """Reload core from the stage, then rebuild the mart from the new core.
    A failed core load raises before the mart is touched."""
    core = reload_core(wh, lines)
    return core + reload_mart(wh)


# ---------------------------------------------------------------- jobs
def _warehouse(spark: SparkSession, root: str | None) -> Warehouse:
    return Warehouse(spark, root or fresh_root(spark))


def load_table_job(spark: SparkSession, tables_dir: str, table: str, root: str | None = None) -> DataFrame:
    wh = _warehouse(spark, root)
    load_table(wh, read_stage_lines(spark, tables_dir), table)
    return wh.read("core", table)


def load_region_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table_job(spark, tables_dir, "region")


def load_nation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table_job(spark, tables_dir, "nation")


def load_supplier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table_job(spark, tables_dir, "supplier")


def load_customer_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table_job(spark, tables_dir, "customer")


def load_part_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table_job(spark, tables_dir, "part")


def load_partsupp_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table_job(spark, tables_dir, "partsupp")


def load_orders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table_job(spark, tables_dir, "orders")


def load_lineitem_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table_job(spark, tables_dir, "lineitem")


def copy_into_orders_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Append the staged order files to an empty orders table; the table after."""
    wh = _warehouse(spark, root)
    copy_into(wh, read_stage_lines(spark, tables_dir), "orders")
    return wh.read("core", "orders")


def reload_core_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    wh = _warehouse(spark, root)
    return wh.row_counts(reload_core(wh, read_stage_lines(spark, tables_dir)))


def reload_mart_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Rebuild the mart from the core view of the export tables."""
    wh = _warehouse(spark, root)
    return wh.row_counts(reload_mart(wh, read_core_view(spark, tables_dir)))


def refresh_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    wh = _warehouse(spark, root)
    return wh.row_counts(refresh(wh, read_stage_lines(spark, tables_dir)), with_layer=True)


def build_mart_table_job(spark: SparkSession, tables_dir: str, table: str, root: str | None = None) -> DataFrame:
    """Build one mart table from the core view of the export tables, write it
    with its checks, and read it back."""
    wh = _warehouse(spark, root)
    core = read_core_view(spark, tables_dir)
    wh.replace({("mart", table): build_mart_tables(core)[("mart", table)]})
    return wh.read("mart", table)


def build_nation_dim_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_mart_table_job(spark, tables_dir, "nation_dim")


def build_customer_dim_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_mart_table_job(spark, tables_dir, "customer_dim")


def build_partsupp_dim_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_mart_table_job(spark, tables_dir, "partsupp_dim")


def build_lineitem_order_fact_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_mart_table_job(spark, tables_dir, "lineitem_order_fact")


# ---------------------------------------------------------------- SQL checks
LOAD_REGION_SQL = load_sql("region")
LOAD_NATION_SQL = load_sql("nation")
LOAD_SUPPLIER_SQL = load_sql("supplier")
LOAD_CUSTOMER_SQL = load_sql("customer")
LOAD_PART_SQL = load_sql("part")
LOAD_PARTSUPP_SQL = load_sql("partsupp")
LOAD_ORDERS_SQL = load_sql("orders")
LOAD_LINEITEM_SQL = load_sql("lineitem")
COPY_INTO_ORDERS_SQL = load_sql("orders")
RELOAD_CORE_SQL = RELOAD_CORE_ROWS_SQL
REFRESH_SQL = REFRESH_ROWS_SQL
RELOAD_MART_SQL = with_mart(" UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows FROM {t}" for t in schemas.MART_BUILD_ORDER))
BUILD_NATION_DIM_SQL = with_mart("SELECT * FROM nation_dim")
BUILD_CUSTOMER_DIM_SQL = with_mart("SELECT * FROM customer_dim")
BUILD_PARTSUPP_DIM_SQL = with_mart("SELECT * FROM partsupp_dim")
BUILD_LINEITEM_ORDER_FACT_SQL = with_mart("SELECT * FROM lineitem_order_fact")
