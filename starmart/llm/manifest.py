"""A Merkle manifest of a document table: one root digest for all rows, and for
every row a proof that it is part of that root.

The rows of each language form a tree in ascending order of doc_id, and the
roots of those trees, in order of language, form the last one. In a tree,
every eight consecutive digests are hashed into one of the next level, until
one is left. To check a row, hash it again and fold in the digests of its proof.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.shared import documents, stored

FANOUT = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def row_digest(**changed: Column) -> Column:
    """The digest of a row of documents; ``changed`` takes the place of columns."""
    def field(name: str) -> Column:
        value = changed.get(name, F.col(name)).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(field, FIELDS)), 256)


def numbered(leaves: DataFrame, *order: str) -> DataFrame:
    """``leaves`` with ``pos``, their place in their ``tree`` by ``order``,
    from 0, and ``n``, the size of the tree.

    Rows are sorted over the cluster and counted within each sorted part. Only
    the sizes of the parts are summed up, so no tree has to fit into a task.
    """
    row = F.monotonically_increasing_id()
    placed = stored(leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                    .select("*", F.shiftright(row, 33).alias("part"), row.alias("row")), "ordered")
    sizes = placed.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("size"))
    tree = Window.partitionBy("tree")
    before = F.sum("size").over(tree.orderBy("part")) - F.col("size")
    starts = stored(sizes.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("size").over(tree).alias("n")), "starts")
    return placed.join(starts, ["tree", "part"]).withColumn("pos", F.col("row") + F.col("shift")).drop("part", "row", "shift")


def levels(leaves: DataFrame) -> list[DataFrame]:
    """The levels above the leaves, lowest first: (tree, level, pos, n, run,
    digest). ``run`` holds the digests below a node and ``n`` the number of
    nodes that its tree has on the level. A tree ends where n is 1."""
    found, below = [], leaves.select("tree", "pos", "n", F.col("leaf").alias("digest"))
    size = leaves.agg(F.max("n")).first()[0] or 0
    while size > 1:
        runs = below.where("n > 1").groupBy("tree", F.floor(F.col("pos") / FANOUT).alias("pos")).agg(
            F.ceil(F.first("n") / FANOUT).alias("n"), F.sort_array(F.collect_list(F.struct("pos", "digest")))["digest"].alias("run"))
        below = stored(runs.select("tree", F.lit(len(found) + 1).alias("level"), "pos", "n", "run",
                                   F.sha2(F.concat_ws("", "run"), 256).alias("digest")), "level")
        found.append(below)
        size = -(-size // FANOUT)
    return found


def step(run: Column, at: Column) -> Column:
    """One step of a proof: the digests before and after one of a run."""
    return F.struct(F.concat_ws("", F.slice(run, F.lit(1), at)).alias("before"),
                    F.concat_ws("", F.slice(run, at + 2, F.lit(FANOUT))).alias("after"))


def jumped(nodes: DataFrame) -> DataFrame:
    """Every node takes over the steps and the pointer of the node that it
    points to, so that it then points twice as far."""
    ahead = nodes.select("tree", F.col("level").alias("up_level"), F.col("pos").alias("up_pos"), F.col("up_level").alias("next_level"),
                         F.col("up_pos").alias("next_pos"), F.col("path").alias("rest"), F.col("top").alias("found"))
    return nodes.join(ahead, ["tree", "up_level", "up_pos"], "left").select(
        "tree", "level", "pos", F.col("next_level").alias("up_level"), F.col("next_pos").alias("up_pos"),
        F.when(F.col("rest").isNull(), F.col("path")).otherwise(F.concat("path", "rest")).alias("path"), F.coalesce("top", "found").alias("top"))


def with_paths(leaves: DataFrame, *order: str) -> DataFrame:
    """``leaves`` (tree, leaf and more) with the last digest of their tree as
    ``top`` and the steps from leaf to top as ``path``.

    Paths come from pointer jumping. A node starts with the step to its parent
    and a pointer to it. Passes double the distance until all pointers have
    passed the top, so a tree of d levels takes log2(d) joins. Leaves, most of
    all nodes, join once, at the end.
    """
    leaves = stored(numbered(leaves, *order), "leaves")
    runs = levels(leaves)
    if not runs:
        return leaves.select("*", F.col("leaf").alias("top"), F.array().cast("array<struct<before: string, after: string>>").alias("path"))
    tops = [r.where("n = 1").selectExpr("tree", "level", "pos", "null up_level", "null up_pos", "array() path", "digest top") for r in runs]
    lower = [r.select("tree", "level", "pos", F.posexplode("run").alias("at", "digest"), "run").select(
        "tree", (F.col("level") - 1).alias("level"), (F.col("pos") * FANOUT + F.col("at")).alias("pos"), F.col("level").alias("up_level"),
        F.col("pos").alias("up_pos"), F.array(step(F.col("run"), F.col("at"))).alias("path"), F.lit(None).alias("top")) for r in runs[1:]]
    nodes = stored(reduce(DataFrame.union, lower + tops), "pointers")
    for _ in range((len(runs) - 1).bit_length()):
        nodes = stored(jumped(nodes), "pointers")
    parents = runs[0].select("tree", "pos", "run").join(nodes.where("level = 1").select("tree", "pos", "path", "top"), ["tree", "pos"])
    parents = parents.withColumnRenamed("pos", "parent")
    at = (F.col("pos") % FANOUT).cast("int")
    path = F.when(F.col("run").isNull(), F.array()).otherwise(F.concat(F.array(step(F.col("run"), at)), "path"))
    return leaves.withColumn("parent", F.floor(F.col("pos") / FANOUT)).join(parents, ["tree", "parent"], "left").select(
        *leaves.columns, F.coalesce("top", "leaf").alias("top"), path.alias("path"))


def fold(digest: Column, path: Column) -> Column:
    """The root that a digest and its proof lead to."""
    return F.aggregate(path, digest, lambda d, s: F.sha2(F.concat(s["before"], d, s["after"]), 256))


def manifest(docs: DataFrame, copy: dict[str, Column] | None = None) -> DataFrame:
    """(doc_id, leaf, subroot, root, path, found) for every row of ``docs``.

    leaf is the row's digest, subroot that of its language, root that of the
    table, and path the proof that leads from leaf to root. found is the digest
    of the row with the columns in ``copy`` changed, such as a delivered copy;
    the copy is sound where ``fold(found, path)`` is root.

    A null counts as a value of its own. Rows without a language form the first
    tree. Rows that share a doc_id, or have none, stand in the order of their
    digests. An empty table gives no rows.
    """
    tree = F.when(F.col("lang").isNull(), "").otherwise(F.concat(F.lit("="), "lang"))
    leaves = docs.select("doc_id", tree.alias("tree"), row_digest().alias("leaf"), row_digest(**(copy or {})).alias("found"))
    placed = stored(with_paths(stored(leaves, "digests"), "doc_id", "leaf"), "proofs")
    trees = placed.where("pos = 0").select(F.lit("all").alias("tree"), F.col("tree").alias("below"), F.col("top").alias("leaf"))
    upper = stored(with_paths(trees, "below").select(
        F.col("below").alias("tree"), F.col("top").alias("root"), F.col("path").alias("rest")), "subroots")
    return placed.join(upper, "tree").select(
        "doc_id", "leaf", F.col("top").alias("subroot"), "root", F.concat("path", "rest").alias("path"), "found")


def manifest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest of the documents, checked against a copy in which every
    third document or so, chosen by checksum, has lost its capital letters."""
    tampered = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    text = F.when(tampered, F.translate("text", ascii_uppercase, ascii_lowercase)).otherwise(F.col("text"))
    proven = manifest(documents(spark, tables_dir), {"text": text})
    proof = F.concat_ws("", F.transform("path", lambda s: F.concat(s["before"], s["after"])))
    return proven.select("doc_id", "leaf", "subroot", "root", F.sha2(proof, 256).alias("proof_sha256"),
                         fold(F.col("found"), F.col("path")).alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
