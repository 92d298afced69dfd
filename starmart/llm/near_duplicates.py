"""Near-duplicate documents by one-permutation MinHash, with every link
confirmed on the documents' full shingle sets."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.shared import candidate_blocks, connected_components, documents, mixed, shingle_hashes, stored, texts_as_bytes

BANDS = 40
ROWS = 5


@cache
def donors() -> np.ndarray:
    """For each bin of a sketch, the order in which it looks for a full bin."""
    rng = np.random.default_rng(20)
    return np.stack([rng.permutation(BANDS * ROWS) for _ in range(BANDS * ROWS)])


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """The LSH keys of a set of sorted 64-bit hashes.

    One permutation: the hash range is cut into bins and each keeps its
    smallest hash. An empty bin copies the first full one in a random order of
    its own (optimal densification), which keeps the chance that two sets agree
    in a bin equal to their similarity."""
    k = BANDS * ROWS
    bins = ((shingles >> np.uint64(32)) * np.uint64(k) >> np.uint64(32)).astype(np.int64)
    first = np.flatnonzero(np.diff(bins, prepend=-1))
    full = np.zeros(k, bool)
    full[bins[first]] = True
    sketch = np.zeros(k, np.uint64)
    sketch[bins[first]] = shingles[first]
    empty = np.flatnonzero(~full)
    order = donors()[empty]
    sketch[empty] = sketch[order[np.arange(len(empty)), full[order].argmax(1)]]
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in sketch.reshape(BANDS, ROWS).T:
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys


def sketches(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, set_id (equal for equal shingle sets) and bands of each text."""
    key = docs.schema["doc_id"].dataType.simpleString()

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_hashes(t) for t in texts_as_bytes(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                 pa.array([band_keys(s).view(np.int64) if len(s) else np.empty(0, np.int64) for s in sets], pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_id", "bands"])

    return docs.select("doc_id", "text").mapInArrow(sketch, f"doc_id {key}, n_shingles bigint, set_id binary, bands array<bigint>")


def links_within(left: list[np.ndarray], right: list[np.ndarray] | None, percent: int) -> list[tuple[int, int]]:
    """Pairs that join all sets similar to each other, directly or in steps.

    One set after another is compared with all that are not reached yet, by
    counting its shingles in their postings. With ``right``, only pairs between
    the two lists are looked for; numbers go on from left to right."""
    sets = left + (right or [])
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    values, number = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(number, kind="stable")
    postings, starts = owner[order], np.concatenate([[0], np.cumsum(np.bincount(number, minlength=len(values)))])
    first = np.cumsum(sizes) - sizes
    side = np.arange(len(sets)) >= len(left)
    waiting, links = np.ones(len(sets), bool), []
    for root in range(len(sets)):
        if not waiting[root]:
            continue
        waiting[root], stack = False, [root]
        while stack:
            i = stack.pop()
            mine = number[first[i] : first[i] + sizes[i]]
            a, n = starts[mine], starts[mine + 1] - starts[mine]
            shared = n > 1
            if not shared.any():
                continue
            a, n = a[shared], n[shared]
            at = np.repeat(a - np.cumsum(n) + n, n) + np.arange(n.sum())
            both = np.bincount(postings[at], minlength=len(sets))
            near = waiting & (100 * both >= percent * (sizes + sizes[i] - both))
            if right is not None:
                near &= side != side[i]
            for j in np.flatnonzero(near).tolist():
                waiting[j] = False
                links.append((i, j))
                stack.append(j)
    return links


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs``.

    Documents are linked if their sets of five-word shingles overlap by at
    least ``percent`` of their union; component_id is the smallest doc_id
    reachable over links, and only that document is kept.

    Equal sets are one class, named by its smallest doc_id. Classes that share
    a band's key get an edge to the smallest class of that key, so a key of n
    classes costs n - 1 edges. Each connected group of candidates is then
    compared on full sets. Groups over a bounded number of classes are dealt to blocks and
    every pair of blocks is a task of its own, so tasks stay bounded and no
    link is lost. A pair at 75 % similarity shares none of the 40 band keys
    with a chance of about 2 in 100,000.

    A text with fewer than five words is one shingle; without words it is
    linked with nothing. Rows with the same doc_id count as one document. Rows
    without doc_id are kept and have no component.
    """
    table = stored(sketches(docs), "sketches")
    classes = (table.where("n_shingles > 0 and doc_id is not null").groupBy("set_id")
               .agg(F.min(F.struct("doc_id", "bands")).alias("first")).select("set_id", "first.*"))
    members = candidate_blocks(classes.select(F.col("doc_id").alias("node"), F.explode("bands").alias("key")))
    texts = docs.select(F.col("doc_id").alias("node"), "text").join(members.hint("merge"), "node")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        low, high = int(rows["low"].iloc[0]), int(rows["high"].iloc[0])
        rows = rows[rows["text"].notna()].sort_values(["mine", "node"], ignore_index=True)
        sets = [shingle_hashes(t.encode()) for t in rows["text"]]
        n = int((rows["mine"] == low).sum())
        links = links_within(sets[:n], sets[n:] if high > low else None, percent) if sets else []
        nodes = rows["node"].to_numpy()
        return pd.DataFrame({"a": nodes[[a for a, _ in links]], "b": nodes[[b for _, b in links]]})

    key = docs.schema["doc_id"].dataType.simpleString()
    links = texts.groupBy("component", "low", "high").applyInPandas(compare, f"a {key}, b {key}")
    # Classes and links together: a repeated doc_id may belong to several classes.
    sets = table.where("n_shingles > 0 and doc_id is not null").select("set_id", F.col("doc_id").alias("a"))
    repeated = stored(sets.groupBy("set_id").agg(F.min("a").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n"), "repeated_sets")
    same = sets.join(repeated, "set_id").select("a", "b")
    found = connected_components(links.union(same.where("a <> b")))
    component = F.coalesce("component", "doc_id")
    return table.join(found, table["doc_id"] == found["node"], "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_duplicates(documents(spark, tables_dir))
