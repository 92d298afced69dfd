"""Collocations: phrases whose words stand together more often than chance has
it, counted over all documents with weighted acyclic automata.

An automaton reads a language and then up to five words. The weight on a path
is the number of places in the text where it can be read, so every phrase's
count lies on the way to the longer ones. An automaton is written as its sorted
paths: each names how many labels it shares with the path before it, the new
labels, and its weight. Languages stand in hex, as their names may hold anything.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.shared import documents, stored, texts_as_bytes

WORDS = 5
# Marks that end a piece of text become line feeds; tabs become spaces.
MARKS = bytes.maketrans(b".,;:!?\x0b\x0c\r\t", b"\n" * 9 + b" ")
TOKEN = re.compile(rb"\n|[^\n ]+")
AUTOMATON = ("words", "shared", "labels", "weights")
PATHS_PER_AUTOMATON = 1 << 21


def sorted_paths(paths: np.ndarray, weights: np.ndarray, labels: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct paths in order, with the weights of equal ones summed."""
    bits = max(1, labels.bit_length())
    width = 64 // bits
    keys = []
    for k in range(0, paths.shape[1], width):
        key = np.zeros(len(paths), np.uint64)
        for column in paths[:, k : k + width].T:
            key = key << np.uint64(bits) | column.astype(np.uint64)
        keys.append(key)
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(paths), bool)
    new[:1] = True
    for key in keys:
        key = key[order]
        new[1:] |= key[1:] != key[:-1]
    starts = np.flatnonzero(new)
    return paths[order[starts]], np.add.reduceat(weights[order], starts) if len(starts) else weights


def written(words: list[bytes], paths: np.ndarray, weights: np.ndarray) -> list[bytes]:
    """The compressed columns of an automaton with these sorted paths."""
    same = np.zeros(paths.shape, bool)
    same[1:] = paths[1:] == paths[:-1]
    shared = np.cumprod(same, axis=1).sum(1).astype(np.uint8)
    used, labels = np.unique(paths[np.arange(paths.shape[1]) >= shared[:, None]], return_inverse=True)
    columns = b"\n".join(words[i] for i in used), shared, labels.astype(np.uint32), weights.astype(np.int64)
    return [zstandard.compress(c) for c in columns]


def words_of(automaton: bytes) -> list[bytes]:
    return zstandard.decompress(automaton).split(b"\n")


def read(number: dict[bytes, int], words: bytes, *arrays: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Sorted paths and weights of an automaton, with words numbered by ``number``."""
    shared, labels, weights = map(zstandard.decompress, arrays)
    begins = np.arange(WORDS + 1) >= np.frombuffer(shared, np.uint8)[:, None]
    paths = np.zeros(begins.shape, np.int32)
    paths[begins] = np.array([number[w] for w in words_of(words)], np.int32)[np.frombuffer(labels, np.uint32)]
    rows = np.arange(len(paths))
    for column in range(WORDS + 1):
        paths[:, column] = paths[np.maximum.accumulate(np.where(begins[:, column], rows, 0)), column]
    return paths, np.frombuffer(weights, np.int64)


def text_paths(batches: Iterator[pa.RecordBatch], limit: int = PATHS_PER_AUTOMATON) -> Iterator[tuple[list[bytes], np.ndarray, np.ndarray]]:
    """(words, sorted paths, weights) for about every ``limit`` words of text.

    Every word starts a path: its language, the word, and up to four more of
    its piece, filled up with the empty label, which is number 0."""
    def empty() -> tuple[defaultdict, list, list, int]:
        number = defaultdict()
        number.default_factory = number.__len__  # the next free number
        number[b"\n"] = 0
        return number, [], [], 0

    number, texts, langs, size = empty()

    def built() -> tuple[list[bytes], np.ndarray, np.ndarray]:
        words = [b"", *list(number)[1:]]
        order = sorted(range(len(words)), key=words.__getitem__)
        rank = np.empty(len(words), np.int32)
        rank[order] = np.arange(len(words))
        labels = np.concatenate([rank[np.concatenate(texts)], np.zeros(WORDS, np.int32)])
        at = np.flatnonzero(labels)
        paths = np.empty((len(at), WORDS + 1), np.int32)
        paths[:, 0] = np.repeat(rank[langs], [len(t) for t in texts])[at]
        paths[:, 1] = labels[at]
        for k in range(1, WORDS):
            paths[:, k + 1] = labels[at + k] * (paths[:, k] != 0)
        paths, weights = sorted_paths(paths, np.ones(len(at), np.int64), len(words))
        return [words[i] for i in order], paths, weights

    for batch in batches:
        for text, lang in zip(texts_as_bytes(batch.column("text")), batch.column("lang").to_pylist()):
            if not text:
                continue
            tokens = TOKEN.findall(text.lower().translate(MARKS))
            tokens.append(b"\n")
            texts.append(np.fromiter(map(number.__getitem__, tokens), np.int32, len(tokens)))
            langs.append(number[b"=" + ("und" if lang is None else lang).encode().hex().encode()])
            size += len(tokens)
            if size >= limit:
                yield built()
                number, texts, langs, size = empty()
    if texts:
        yield built()


def first_at_or_after(words: list[bytes], paths: np.ndarray, bound: list[bytes]) -> int:
    """The place of the first sorted path that is not before ``bound``."""
    low, high = 0, len(paths)
    for column, word in enumerate(bound):
        label = bisect_left(words, word)
        part = paths[low:high, column]
        found = label < len(words) and words[label] == word
        low, high = low + np.searchsorted(part, label), low + np.searchsorted(part, label, "right") if found else low
        if not found:
            break
    return int(low)


def range_bounds(docs: DataFrame, ranges: int, rows: int, seen: int = 4000, per_range: int = 50) -> list[list[bytes]]:
    """Paths that cut the text's paths into about equal ranges, judged by a
    sample of about ``seen`` documents. They only balance the work."""
    if ranges < 2:
        return []
    share = min(1.0, seen / rows)

    def some(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, paths, weights in text_paths(batches):
            picked = paths[np.linspace(0, len(paths) - 1, min(len(paths), 4 * per_range)).astype(int)] if len(paths) else paths
            yield pa.RecordBatch.from_arrays([pa.array([[words[i] for i in p] for p in picked], pa.list_(pa.binary())),
                                              pa.array(np.full(len(picked), weights.sum() / max(1, len(picked))))], ["path", "weight"])

    sample = docs.sample(share, seed=1).select("text", "lang").mapInArrow(some, "path array<binary>, weight double")
    found = sorted((list(map(bytes, r["path"])), r["weight"]) for r in sample.toLocalIterator())
    if not found:
        return []
    total = np.cumsum([w for _, w in found])
    cuts = np.searchsorted(total, total[-1] * np.arange(1, ranges) / ranges)
    return [found[i][0] for i in sorted(set(cuts.tolist()))]


def phrase_counts(docs: DataFrame, at_least: int, range_bytes: int = 16 << 20) -> DataFrame:
    """(lang, phrase, words, n): how often phrases of one to five words occur
    in each language, from ``at_least`` times on. The empty phrase, of no
    words, has the number of all words.

    Every part of the table builds automata from its sorted paths and sends
    them on in ranges. The automata of a range are united into one, with
    weights summed. A phrase that stands on the border of two ranges is in both;
    its weights are added at the end. More text gives more ranges, of about
    ``range_bytes`` of text each, so no task grows with the corpus, and a very
    frequent phrase is one path of each automaton.
    """
    rows, size = docs.agg(F.count("text"), F.sum(F.octet_length("text").cast("bigint"))).first()
    bounds = range_bounds(docs, -(-(size or 0) // range_bytes), rows)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, paths, weights in text_paths(batches):
            cuts = [0, *(first_at_or_after(words, paths, b) for b in bounds), len(paths)]
            for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
                if a < b:
                    columns = [pa.array([c], pa.binary()) for c in written(words, paths[a:b], weights[a:b])]
                    yield pa.RecordBatch.from_arrays([pa.array([i], pa.int32()), *columns], ["range", *AUTOMATON])

    def unite(automata: pd.DataFrame) -> pd.DataFrame:
        words = sorted({b""}.union(*map(words_of, automata["words"])))
        number = {w: i for i, w in enumerate(words)}
        parts = [read(number, *a) for a in automata[[*AUTOMATON]].itertuples(index=False)]
        paths, weights = sorted_paths(np.concatenate([p for p, _ in parts]), np.concatenate([w for _, w in parts]), len(words))
        found, new = [], np.zeros(len(paths), bool)
        new[0] = True
        for depth in range(WORDS + 1):
            new[1:] |= paths[1:, depth] != paths[:-1, depth]
            starts = np.flatnonzero(new)
            n = np.add.reduceat(weights, starts)
            kept = (n >= at_least) | (depth == 0)
            kept[[0, -1]] = True  # the next range may have more
            kept &= paths[starts, depth] != 0
            for path, count in zip(paths[starts[kept], : depth + 1].tolist(), n[kept].tolist()):
                found.append((bytes.fromhex(words[path[0]][1:].decode()).decode(), b" ".join(words[i] for i in path[1:]).decode(), depth, count))
        return pd.DataFrame(found, columns=["lang", "phrase", "words", "n"])

    automata = docs.select("text", "lang").mapInArrow(build, "range int, " + ", ".join(f"{c} binary" for c in AUTOMATON))
    counts = automata.groupBy("range").applyInPandas(unite, "lang string, phrase string, words int, n bigint")
    return counts.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).where((F.col("n") >= at_least) | (F.col("words") == 0))


def part(first: Column | int, length: Column | int) -> Column:
    """Words of the phrase, from ``first`` (1 is the first)."""
    return F.array_join(F.slice(F.split("phrase", " "), first, length), " ")


def collocations(docs: DataFrame, at_least: int = 100, inside_percent: int = 100) -> DataFrame:
    """(lang, phrase, words, a, l, r, n, score) for phrases of two to five
    words that occur at least ``at_least`` times in a language.

    a is the phrase's count, n that of all words, and l and r those of its two
    parts at the cut where they explain it best: where score, the floor of
    1000 * a * n / (l * r), is lowest. Of equal cuts the first counts. Each
    part is as frequent as the phrase, so the counts of the automata hold it;
    the parts are composed with them by a join.

    Left out are phrases that stand inside a longer one with at least
    ``inside_percent`` percent of their count. Null and empty texts have no
    words; rows without a language count as ``und``, and repeated rows count
    each time. A text may have any length.
    """
    counts = stored(phrase_counts(docs, at_least), "phrase_counts")
    phrases = counts.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"))
    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).withColumn(
        "left", part(1, F.col("cut"))).withColumn("right", part(F.col("cut") + 1, F.col("words")))
    parts = counts.where("words between 1 and 4")
    composed = cuts.join(parts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"]).join(
        parts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"]).join(
        counts.where("words = 0").select("lang", "n"), "lang")
    score = F.expr("(1000 * cast(a as decimal(38, 0)) * n) div (cast(l as decimal(38, 0)) * r)")
    scored = composed.withColumn("score", score).groupBy("lang", "phrase", "words", "a", "n").agg(
        F.min(F.struct("score", "cut", "l", "r")).alias("best"))

    longer = phrases.where("words > 2").withColumn("size", F.explode(F.sequence(F.lit(2), F.col("words") - 1)))
    longer = longer.withColumn("first", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)))
    within = longer.groupBy("lang", part(F.col("first"), F.col("size")).alias("phrase")).agg(F.max("a").alias("longer"))
    alone = F.col("longer").isNull() | (100 * F.col("longer") < inside_percent * F.col("a"))
    return scored.join(within, ["lang", "phrase"], "left").where(alone).select("lang", "phrase", "words", "a", "best.l", "best.r", "n", "best.score")


def collocations_job(spark: SparkSession, tables_dir: str, top: int = 2000) -> DataFrame:
    """The ``top`` collocations of each language, best first."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = collocations(documents(spark, tables_dir)).withColumn("rank", F.row_number().over(order).cast("bigint"))
    return ranked.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
