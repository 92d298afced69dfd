"""Helpers shared by the corpus operators: intermediate tables, word splitting
and hashing, and connected components over an edge table."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.session import file_system, fresh_root

# Spark deletes the shuffle files of a query when it ends, not when the JVM
# happens to collect its garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The document table of a folder."""
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def stored(df: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """``df`` written once to the shared folder and read back, so that later
    steps, repeated reads and retried tasks never recompute what made it. Its
    shuffle files are then of no more use and leave the executors' disks."""
    spark = df.sparkSession
    path = folder or fresh_root(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.parquet(path)


@contextmanager
def stored_for_now(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Like ``stored``, but the table is deleted when the block ends. Only what
    is written within the block may be made from it."""
    spark = df.sparkSession
    folder = fresh_root(spark, name)
    try:
        yield stored(df, name, folder)
    finally:
        files, as_path = file_system(spark, folder)
        files.delete(as_path(folder), True)


def within_bytes(sample: DataFrame, group: str, order: str, limit: int) -> DataFrame:
    """The first rows of each group, in ``order``, whose whole texts come to
    about ``limit`` bytes: the row that passes the limit is the last. Long
    texts so make a training sample of fewer rows, never of cut texts."""
    size = F.octet_length("text").cast("bigint")
    before = F.sum(size).over(Window.partitionBy(group).orderBy(order, "text")) - size
    return sample.withColumn("_before", before).where(F.col("_before") < limit).drop("_before")


def texts_as_bytes(column: pa.Array) -> list[bytes | None]:
    """The UTF-8 bytes of a string column, without decoding them."""
    return column.cast(pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()).to_pylist()


def hash_words(words: list[bytes]) -> np.ndarray:
    """A stable 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_hashes(text: bytes | None, width: int = 5) -> np.ndarray:
    """The sorted distinct hashes of a text's word shingles. Words are runs
    without ASCII white space, with A-Z lower-cased. A text of fewer words is
    one shingle; one without words has none."""
    words = text.lower().split() if text else []
    if not words:
        return np.empty(0, np.uint64)
    h = hash_words(words)
    if len(h) < width:
        return mixed(np.array([xxhash.xxh3_64_intdigest(h.tobytes())], np.uint64))
    n = len(h) - width + 1
    out = h[:n].copy()
    for k in range(1, width):
        out = mixed(out) + h[k : n + k]
    return np.unique(mixed(out))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b): component is the
    smallest node reachable.

    Alternates two steps that keep connectivity and turn every component into
    a star around its smallest node: each node first hands its larger
    neighbours to the smallest node it sees, then its smaller ones. The number
    of passes grows with the logarithm of the longest chain. Each pass writes
    its edges to the shared folder, and only two sums reach the driver. The
    smallest neighbours are written too: joined as a table of its own, a node
    with very many edges can be split over tasks.
    """
    def larger_first(e: DataFrame) -> DataFrame:
        return e.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    def state(e: DataFrame) -> tuple:
        return tuple(e.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = stored(larger_first(edges), "edges")
    seen = state(edges)
    while seen[0]:
        both = edges.union(edges.select("b", "a"))
        near = stored(both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")), "nearest")
        large = larger_first(both.join(near, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").select("b", "m").union(low.select("a", "m")).toDF("a", "b")
        edges = stored(larger_first(small), "edges")
        now = state(edges)
        if now == seen:
            break
        seen = now
    return edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")).union(
        edges.select("b", "b").distinct())


def candidate_blocks(keys: DataFrame, block: int = 4096) -> DataFrame:
    """Bounded groups of nodes to compare, from (node, key) rows.

    Nodes that share a key are candidates. Each gets one edge to the smallest
    node of the key, never to all others, and every connected group is to be
    compared within itself, as ``component_blocks`` deals it out.
    """
    hubs = stored(keys.groupBy("key").agg(F.min("node").alias("hub"), F.count("*").alias("n")).where("n > 1").drop("n"), "hubs")
    return component_blocks(keys.join(hubs, "key").where("node <> hub").select(F.col("node").alias("a"), F.col("hub").alias("b")), block)


def component_blocks(edges: DataFrame, block: int = 4096) -> DataFrame:
    """The connected groups of the edges (a, b), in parts of bounded size.

    A group of over ``block`` nodes is dealt to blocks, and each pair of blocks
    is compared apart. Returns (node, component, mine, low, high): node belongs
    to block ``mine`` and takes part in comparing the blocks ``low`` and
    ``high`` of its component.
    """
    groups = connected_components(edges)
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    members = groups.join(sizes, "component").withColumn("mine", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    return members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "node", "component", "mine", F.least("mine", "other").alias("low"), F.greatest("mine", "other").alias("high"))
