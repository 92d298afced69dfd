"""Near-duplicate documents by SimHash fingerprints that differ in few bits,
found through an inverted index of the bytes at each position."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.shared import connected_components, documents, stored, texts_as_bytes

BYTES = 8
BITS = 3


def fingerprint(text: bytes | None) -> int:
    """The 64-bit SimHash of a text's runs of three words: a bit is set if it
    is in over half of their hashes. A text of fewer words is one run; without
    words the fingerprint is zero."""
    words = text.lower().split() if text else []
    if not words:
        return 0
    shingles = map(b" ".join, zip(words, words[1:], words[2:])) if len(words) > 2 else [b" ".join(words)]
    n = max(1, len(words) - 2)
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=42), shingles), np.uint64, n).view(np.uint8).reshape(-1, BYTES)
    ones = sum(np.unpackbits(hashes[k : k + 65536], axis=1).sum(0, dtype=np.int64) for k in range(0, n, 65536))
    return int(np.packbits(2 * ones > n).view(np.int64)[0])


def fingerprints(docs: DataFrame) -> DataFrame:
    """(doc_id, print) of every row."""
    key = docs.schema["doc_id"].dataType.simpleString()

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([fingerprint(t) for t in texts_as_bytes(batch.column("text"))], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), found], ["doc_id", "print"])

    return docs.select("doc_id", "text").mapInArrow(prints, f"doc_id {key}, print bigint")


def byte_mask(positions: int) -> int:
    """The bits of a fingerprint that belong to a set of byte positions."""
    return int(np.array([255 * (positions >> i & 1) for i in range(BYTES)], np.uint8).view(np.int64)[0])


def wider(positions: int) -> list[int]:
    """The set with one more position, four ways. Of any four further bytes,
    three differing bits leave at least one equal."""
    return [positions | 1 << i for i in range(BYTES) if not positions >> i & 1][: BITS + 1]


def posting_lists(prints: DataFrame, limit: int) -> DataFrame:
    """(key, node, print): the fingerprints under the bytes that they have at
    certain positions.

    Fingerprints with up to three different bits agree in at least five of
    eight bytes, so in both bytes of one of four pairs: these are the first
    lists. A list of over ``limit`` entries is replaced by lists for one more
    byte, again four ways, until five bytes are fixed. Lists so stay short at
    any number of fingerprints, and no two that should meet are parted.
    """
    def by_positions(sets: list[int], value: object) -> Column:
        return F.create_map(*[x for s in sets for x in (F.lit(s), value(s))])[F.col("positions")]

    def keyed(rows: DataFrame, sets: list[int]) -> DataFrame:
        part = F.col("print").bitwiseAND(by_positions(sets, lambda s: F.lit(byte_mask(s))))
        return stored(rows.select("node", "print", "positions", F.xxhash64("positions", part).alias("key")), "postings")

    sets = [3 << i for i in range(0, BYTES, 2)]
    rows = keyed(prints.select("node", "print", F.explode(F.array(*map(F.lit, sets))).alias("positions")), sets)
    short = []
    while sets[0].bit_count() < BYTES - BITS:
        long = stored(rows.groupBy("key").count().where(F.col("count") > limit).select("key"), "long_lists")
        if long.isEmpty():
            break
        short.append(rows.join(long, "key", "left_anti"))
        more = F.explode(by_positions(sets, lambda s: F.array(*map(F.lit, wider(s)))))
        split = rows.join(long, "key").select("node", "print", more.alias("positions"))
        sets = sorted({w for s in sets for w in wider(s)})
        rows = keyed(split, sets)
    for part in short:
        rows = rows.union(part.select(rows.columns))
    return rows.select("key", "node", "print")


def close_pairs(key: np.ndarray, prints: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """The rows of the same list that differ in at most three bits.

    Rows are sorted by key. The bytes that two rows share are counted first;
    only pairs that share enough are compared bit by bit. A list of over
    ``limit`` rows has five bytes in common, so each row's possible partners
    are looked up instead: all values with up to three of the other bits changed.
    """
    starts = np.flatnonzero(np.diff(key, prepend=key[0] - 1 if len(key) else 0))
    sizes = np.diff(starts, append=len(key))
    left, right = [], []
    for start, size in zip(starts[sizes > limit], sizes[sizes > limit]):
        rows = start + np.argsort(prints[start : start + size])
        mine = prints[rows]
        varying = [b for b in range(64) if int(np.bitwise_or.reduce(mine ^ mine[0])) >> b & 1]
        for flips in (f for n in range(BITS + 1) for f in combinations(varying, n)):
            other = mine ^ np.uint64(sum(1 << b for b in flips))
            at = np.minimum(np.searchsorted(mine, other), len(mine) - 1)
            hit = (mine[at] == other) & (at != np.arange(len(mine)))
            left.append(rows[hit])
            right.append(rows[at[hit]])
    at, step = np.flatnonzero(np.repeat(sizes <= limit, sizes)), 1
    while True:
        at = at[at + step < len(key)]
        at = at[key[at] == key[at + step]]
        if not len(at):
            break
        differ = prints[at] ^ prints[at + step]
        shared = (differ.view(np.uint8).reshape(-1, BYTES) == 0).sum(1)
        near = np.flatnonzero(shared >= BYTES - BITS)
        near = near[np.bitwise_count(differ[near]) <= BITS]
        left.append(at[near])
        right.append(at[near] + step)
        step += 1
    return np.concatenate([*left, at]), np.concatenate([*right, at])


def first_reached(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of n rows, the first one that is reachable over the pairs."""
    label = np.arange(n)
    while True:
        new = label.copy()
        np.minimum.at(new, left, label[right])
        np.minimum.at(new, right, label[left])
        new = new[new]
        if (new == label).all():
            return label
        label = new


def fingerprint_groups(docs: DataFrame, limit: int = 1000) -> DataFrame:
    """(doc_id, print, component_id) for every row of ``docs``.

    Documents are linked if their fingerprints differ in at most three bits;
    component_id is the smallest doc_id reachable over links, the row's own
    included. Equal fingerprints are compared once. Within a posting list each
    fingerprint gives at most one link, to the first that it is connected with.

    Texts that are null or without words have fingerprint zero and are linked
    like any other. Rows that share a doc_id are grouped each by its own text.
    Rows without doc_id count for no group and take the smallest doc_id that
    their text leads to, if any. ``limit`` bounds the lists compared pair by
    pair and changes no result.
    """
    table = stored(fingerprints(docs), "fingerprints")
    classes = stored(table.where("doc_id is not null").groupBy("print").agg(F.min("doc_id").alias("node")), "distinct_fingerprints")
    lists = posting_lists(classes, limit).repartition("key").sortWithinPartitions("key")

    def links(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(parts).combine_chunks()
        prints = rows["print"].to_numpy().view(np.uint64)
        first = first_reached(len(rows), *close_pairs(rows["key"].to_numpy(), prints, limit))
        linked = np.flatnonzero(first != np.arange(len(rows)))
        node = rows["node"].combine_chunks()
        return pa.RecordBatch.from_arrays([node.take(pa.array(linked)), node.take(pa.array(first[linked]))], ["a", "b"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []  # the last list may go on in the next batch
        for batch in batches:
            if not batch.num_rows:
                continue
            key = batch.column("key").to_numpy()
            last = int(np.searchsorted(key, key[-1]))
            if last or (held and held[0].column("key")[0].as_py() != key[0]):
                yield links([*held, batch.slice(0, last)])
                held = []
            held.append(batch.slice(last))
        if held:
            yield links(held)

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = connected_components(lists.mapInArrow(compare, f"a {kind}, b {kind}"))
    groups = stored(classes.join(found, "node", "left").select("print", F.coalesce("component", "node").alias("component_id")), "groups")
    return table.join(groups, "print", "left").select("doc_id", "print", "component_id")


def fingerprint_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of every document."""
    digits = F.lower(F.lpad(F.hex("print"), 16, "0"))
    return fingerprint_groups(documents(spark, tables_dir)).select("doc_id", digits.alias("fingerprint"), "component_id")
