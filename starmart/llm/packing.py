"""Packing of tokenised documents into sequences of a fixed length by a
grouping genetic algorithm."""

from __future__ import annotations

import os
import random
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.shared import documents, stored
from starmart.llm.token_ids import encoder, id_lists

ISLANDS = 3
POPULATION = 4
GENERATIONS = 6
MIGRATIONS = 2
ITEMS_PER_SHARD = 8192


def cut_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 2,
               digest: bool = False) -> DataFrame:
    """The token ids of every text and ``end_id``, cut into pieces of at most
    ``capacity`` ids.

    Only longer documents are cut; their first piece takes the remainder.
    Columns: doc_id, piece (from 0), start (ids of the document before it),
    length, row (a number of its own for each piece) and ids, or ids_crc32
    where only a ``digest`` of the ids is wanted. Null texts count as empty.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc, row = encoder(tokenizer_path), TaskContext.get().partitionId() << 40
        for batch in batches:
            for k in range(0, batch.num_rows, 1000):
                part = batch.slice(k, 1000)
                where, pieces = [], []
                for i, ids in enumerate(enc.encode(part.column("text").to_pylist())):
                    ids += end
                    n = len(ids) // 4
                    cuts = [0, *range(n % capacity or capacity, n + 1, capacity)] if n > capacity else [0, n]
                    for p, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        where.append((i, p, a, b - a))
                        pieces.append(ids[4 * a : 4 * b])
                i, p, a, n = np.array(where, np.int64).reshape(-1, 4).T
                last = pa.array([zlib.crc32(x) for x in pieces], pa.int64()) if digest else id_lists(pieces)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(i)), pa.array(p.astype(np.int32)), pa.array(a), pa.array(n),
                     pa.array(row + np.arange(len(i))), last],
                    ["doc_id", "piece", "start", "length", "row", "ids_crc32" if digest else "ids"])
                row += len(i)

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {key}, piece int, start bigint, length bigint, row bigint, "
             + ("ids_crc32 bigint" if digest else "ids array<int>"))


class Bins:
    """Groups of items under one capacity, with best-fit insertion.

    Bins are kept by free space; an integer with one bit for each amount of
    free space finds the fullest bin that still takes an item."""

    def __init__(self, capacity: int, lengths: list[int]) -> None:
        self.capacity, self.lengths = capacity, lengths
        self.by_free: list[list[list[int]]] = [[] for _ in range(capacity + 1)]
        self.open = 0

    def put(self, items: list[int], free: int) -> None:
        self.by_free[free].append(items)
        self.open |= 1 << free

    def add(self, item: int) -> None:
        n = self.lengths[item]
        fitting = self.open >> n
        if not fitting:
            self.put([item], self.capacity - n)
            return
        free = n + (fitting & -fitting).bit_length() - 1
        items = self.by_free[free].pop()
        if not self.by_free[free]:
            self.open ^= 1 << free
        items.append(item)
        self.put(items, free - n)

    def groups(self) -> list[tuple[int, list[int]]]:
        """(free space, items) of each bin, the fullest first."""
        return [(free, items) for free, bins in enumerate(self.by_free) for items in bins]


def cross(keep: list, give: list, capacity: int, lengths: list[int], rng: random.Random) -> list:
    """A child of two packings: some of the giver's best-filled bins go in
    whole, bins of the keeper that share an item with them are dissolved, as
    are some of its worst-filled ones, and the items set free are inserted
    again by best fit, the longest first."""
    share = rng.uniform(0.1, 0.6)
    injected = [g for g in give[: len(give) * 2 // 3 + 1] if rng.random() < share]
    taken = {i for _, items in injected for i in items}
    bins, loose = Bins(capacity, lengths), []
    for free, items in injected:
        bins.put(list(items), free)
    worst = len(keep) - max(1, len(keep) // 20)
    for k, (free, items) in enumerate(keep):
        if k < worst and taken.isdisjoint(items):
            bins.put(list(items), free)
        else:
            loose += [i for i in items if i not in taken]
    loose.sort(key=lambda i: lengths[i], reverse=True)
    for i in loose:
        bins.add(i)
    return bins.groups()


def fitness(groups: list, capacity: int) -> tuple[int, int]:
    """Fewer bins first, then more uneven ones, which leave room to improve."""
    return -len(groups), sum((capacity - free) ** 2 for free, _ in groups)


def evolve(lengths: list[int], capacity: int, seeds: list[list], rng: random.Random) -> list:
    """The best packing an island finds from the packings it was given."""
    fewest = -(-sum(lengths) // capacity)
    people = list(seeds)
    while len(people) < POPULATION:
        order = sorted(range(len(lengths)), key=lambda i: lengths[i] * (1 if not people else rng.uniform(0.9, 1)), reverse=True)
        bins = Bins(capacity, lengths)
        for i in order:
            bins.add(i)
        people.append(bins.groups())
        if len(people[-1]) == fewest:
            return people[-1]
    people.sort(key=lambda g: fitness(g, capacity), reverse=True)
    for _ in range(GENERATIONS):
        if len(people[0]) == fewest:
            break
        a, b = rng.sample(people, 2)
        people[-1] = cross(a, b, capacity, lengths, rng)
        people.sort(key=lambda g: fitness(g, capacity), reverse=True)
    return people[0]


def place_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """``pieces`` (length, a distinct row number, and any other columns) with
    the sequence_id and offset where each is placed.

    Full pieces are sequences of their own. The others are dealt at random to
    shards of a bounded size; several islands evolve packings of each shard,
    and each migration hands an island's best packing to its neighbour. The
    best packing of a shard's islands wins. Packings travel as (row, bin)
    lists of one shard each, so no task holds more than a shard's items.
    ``pieces`` should be a stored table, since it is read more than once.
    """
    part = pieces.where(F.col("length") < capacity).select("row", F.col("length").cast("int").alias("length"))
    shards = -(-part.count() // ITEMS_PER_SHARD) or 1
    state = part.select(
        F.pmod(F.xxhash64("row"), F.lit(shards)).alias("shard"), "row", "length",
        F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island")).withColumn("bin", F.array().cast("array<int>"))
    columns = "shard bigint, row bigint, length int, island int, bin array<int>"

    def given_packings(rows: pd.DataFrame, lengths: list[int]) -> list[list]:
        seeds = []
        for given in zip(*rows["bin"], strict=True):
            groups: dict[int, list[int]] = {}
            for i, b in enumerate(given):
                groups.setdefault(b, []).append(i)
            seeds.append(sorted(((capacity - sum(lengths[i] for i in g), g) for g in groups.values()), key=lambda x: x[0]))
        return seeds

    def evolve_island(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("row", ignore_index=True)
        lengths = rows["length"].tolist()
        seeds = given_packings(rows, lengths)
        seed = int(rows["shard"][0]) * 1_000_003 + int(rows["island"][0]) * 101 + len(seeds)
        bins = [0] * len(rows)
        for b, (_, items) in enumerate(evolve(lengths, capacity, seeds, random.Random(seed))):
            for i in items:
                bins[i] = b
        return rows.assign(bin=[[b] for b in bins])

    def take_best(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("row", ignore_index=True)
        lengths = rows["length"].tolist()
        best = max(given_packings(rows, lengths), key=lambda g: fitness(g, capacity))
        bins, offsets = np.empty(len(rows), np.int32), np.empty(len(rows), np.int64)
        for b, (_, items) in enumerate(best):
            at = 0
            for i in items:
                bins[i], offsets[i] = b, at
                at += lengths[i]
        return pd.DataFrame({"placed": rows["row"], "shard": rows["shard"], "bin": bins, "offset": offsets})

    def in_order(island: str) -> Column:
        """An item's bin in the packing of each island, in the order of islands."""
        packings = F.array_sort(F.collect_list(F.struct(island, "bin")))
        return F.transform(packings, lambda x: x["bin"][0]).alias("bin")

    for _ in range(MIGRATIONS):
        best = stored(state.groupBy("shard", "island").applyInPandas(evolve_island, columns), "islands")
        # An island goes on with its own best packing and its neighbour's.
        both = best.withColumn("from", F.col("island")).withColumn(
            "island", F.explode(F.array("island", (F.col("island") + 1) % ISLANDS)))
        state = both.groupBy("shard", "row", "length", "island").agg(in_order("from"))
    final = best.groupBy("shard", "row", "length").agg(in_order("island"))
    placed = final.groupBy("shard").applyInPandas(take_best, "placed bigint, shard bigint, bin int, offset bigint")
    return pieces.join(placed, pieces["row"] == placed["placed"], "left").select(
        *(pieces[c] for c in pieces.columns if c != "row"),
        F.coalesce(F.col("shard") * (1 << 20) + F.col("bin"), -1 - F.col("row")).alias("sequence_id"),
        F.coalesce("offset", F.lit(0)).cast("bigint").alias("offset"))


def packed_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies among sequences of 1024 tokens."""
    tokenizer = os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.json"
    return place_pieces(stored(cut_pieces(documents(spark, tables_dir), tokenizer, digest=True), "pieces"))
