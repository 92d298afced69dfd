"""Benchmark decontamination: find the passages that documents share with test
items, by an FM-index over each shard of the corpus, and cut them out."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.shared import documents, texts_as_bytes

WINDOW = 10
SAMPLE = 16
SHARD_WORDS = 1_000_000
# Words are runs of digits, letters and non-ASCII characters, A-Z lower-cased.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


class FMIndex:
    """Backward search and location in a sequence of small integers.

    The last column of the sorted rotations is held in a wavelet matrix: one
    bit row for each bit of the symbols, with counts of ones, so that the
    occurrences of any symbol before any row are found in as many steps as a
    symbol has bits. Every SAMPLE-th position of the sequence is kept; others
    are found by walking back to one. All methods take arrays of queries."""

    def __init__(self, symbols: np.ndarray) -> None:
        s = np.append(symbols.astype(np.int64) + 1, 0)
        order = suffix_order(s)
        self.last = s[order - 1]
        self.before = np.concatenate([[0], np.cumsum(np.bincount(s))])
        self.levels, row = [], self.last
        for bit in range(int(s.max()).bit_length() - 1, -1, -1):
            ones = (row >> bit) & 1
            counts = np.concatenate([[0], np.cumsum(ones)])
            self.levels.append((bit, counts, len(row) - counts[-1]))
            row = np.concatenate([row[ones == 0], row[ones == 1]])
        self.kept = np.where(order % SAMPLE == 0, order, -1)

    def follow(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        for bit, ones, zeros in self.levels:
            row = np.where((symbol >> bit) & 1, zeros + ones[row], row - ones[row])
        return row

    def rank(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in the last column before each row."""
        return self.follow(symbol, row) - self.follow(symbol, np.zeros_like(row))

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows that start with each phrase (one a line), as ranges."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.last))
        for symbol in phrases.T[::-1] + 1:
            known = np.minimum(symbol, len(self.before) - 2)
            low, high = (self.before[known] + self.rank(known, r) for r in (low, high))
            high = np.where(symbol == known, high, low)
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """The positions in the sequence where the rows start."""
        found, steps, todo = np.full(len(rows), -1), np.zeros(len(rows), np.int64), np.arange(len(rows))
        rows = rows.copy()
        while len(todo):
            at = self.kept[rows[todo]]
            found[todo[at >= 0]] = at[at >= 0] + steps[todo[at >= 0]]
            todo = todo[at < 0]
            symbol = self.last[rows[todo]]
            rows[todo] = self.before[symbol] + self.rank(symbol, rows[todo])
            steps[todo] += 1
        return found


def suffix_order(s: np.ndarray) -> np.ndarray:
    """The suffixes of a sequence in order, by doubling the compared length."""
    rank, width = np.unique(s, return_inverse=True)[1], 1
    while True:
        key = rank * (len(s) + 1)
        key[: len(s) - width] += rank[width:] + 1
        order = np.argsort(key, kind="stable")
        new = np.cumsum(np.diff(key[order], prepend=key[order[0]]) > 0)
        rank = np.empty(len(s), np.int64)
        rank[order] = new
        if new[-1] == len(s) - 1 or width >= len(s):
            return order
        width *= 2


class Phrases:
    """The windows of a block of test items: ten consecutive words, or all
    words of a shorter item."""

    def __init__(self, items: list[tuple[object, bytes]]) -> None:
        self.words: dict[bytes, int] = {}
        self.items: dict[tuple[int, ...], set] = defaultdict(set)
        for item, text in items:
            ids = [self.words.setdefault(w, len(self.words) + 1) for w in text.translate(PLAIN).split()]
            for k in range(max(1, len(ids) - WINDOW + 1) if ids else 0):
                self.items[tuple(ids[k : k + WINDOW])].add(item)
        lengths = sorted({len(w) for w in self.items})
        self.by_length = {n: [w for w in self.items if len(w) == n] for n in lengths}
        self.shortest = min(lengths, default=0)

    def search(self, texts: list[list[bytes]]) -> list[tuple[np.ndarray, set]]:
        """For each list of words, which ones lie in a window, and the items met.

        Only runs of words that all occur in some item, at least as long as the
        shortest window, can hold a match; the index is built over these."""
        found = [(np.zeros(len(t), bool), set()) for t in texts]
        if not self.items:
            return found
        symbols = np.concatenate([np.fromiter((self.words.get(w, 0) for w in [*t, b""]), np.int64, len(t) + 1) for t in texts])
        ends = np.flatnonzero(np.append(symbols, 0) == 0)
        starts = np.concatenate([[0], ends[:-1] + 1])
        long = ends - starts >= self.shortest
        if not long.any():
            return found
        # Each run, with the zero after it.
        lengths = (ends - starts + 1)[long]
        places = np.repeat(starts[long] - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths) + np.arange(lengths.sum())
        index = FMIndex(np.append(symbols, 0)[places])
        first = np.cumsum([0, *(len(t) + 1 for t in texts)])
        for n, windows in self.by_length.items():
            low, high = index.search(np.array(windows, np.int64))
            which = np.repeat(np.arange(len(windows)), high - low)
            if not len(which):
                continue
            rows = np.arange(len(which)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + low[which]
            at = places[index.locate(rows)]
            text = np.searchsorted(first, at, "right") - 1
            for t, word, w in zip(text.tolist(), (at - first[text]).tolist(), which.tolist(), strict=True):
                found[t][0][word : word + n] = True
                found[t][1].update(self.items[windows[w]])
        return found


def find_overlap(docs: DataFrame, benchmark: DataFrame, cut: bool = False, block_bytes: int = 32 << 20) -> DataFrame:
    """``docs`` with n_words, hit_spans (first word and the one after the last
    of each shared passage) and item_ids (items met, in no order).

    Every document word inside any occurrence of an item's window is hit. With
    ``cut``, the text loses the hit passages, from the first letter of their
    first word to the last of their last; otherwise it is left out. Items go
    to the tasks in blocks of about ``block_bytes``, one pass over the
    documents for each, so a benchmark of any size works; items without id or
    text are ignored. Null texts have no words. Columns of the new names in
    ``docs`` are replaced.
    """
    items = benchmark.where("item_id is not null and text is not null").select("item_id", "text")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // block_bytes + 1
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    new = {"n_words": "bigint", "hit_spans": "array<struct<first:bigint,last:bigint>>", "item_ids": f"array<{id_type}>"}
    df = docs.drop(*new).select("*", F.lit(0).cast("bigint").alias("n_words"), *(F.array().cast(t).alias(c) for c, t in list(new.items())[1:]))
    for b in range(blocks):
        some = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b).collect()
        last = b == blocks - 1
        df = _search_block(df, Phrases([(r["item_id"], r["text"].encode()) for r in some]), cut and last, last and not cut)
    return df


def spans_of(hit: np.ndarray) -> list[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(hit.astype(np.int8), prepend=0, append=0))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True))


def without(text: bytes, spans: list[tuple[int, int]]) -> str:
    """A text without the characters of some runs of its words."""
    words = [m.span() for m in WORD.finditer(text.translate(PLAIN))]
    kept, at = [], 0
    for first, last in spans:
        kept.append(text[at : words[first][0]])
        at = words[last - 1][1]
    return b"".join([*kept, text[at:]]).decode()


def _search_block(df: DataFrame, phrases: Phrases, cut: bool, drop_text: bool) -> DataFrame:
    names = [c for c in df.columns if not (drop_text and c == "text")]
    types = {c: df.schema[c].dataType.simpleString() for c in names}

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = texts_as_bytes(batch.column("text"))
            spans, items = batch.column("hit_spans").to_pylist(), batch.column("item_ids").to_pylist()
            n_words, some, size = [], [], 0
            cleaned = batch.column("text").to_pylist() if cut else None

            def finish(first: int, some: list[list[bytes]]) -> None:
                for i, (hit, met) in enumerate(phrases.search(some), first):
                    for s in spans[i]:
                        hit[s["first"] : s["last"]] = True
                    found = spans_of(hit)
                    spans[i] = [{"first": a, "last": b} for a, b in found]
                    items[i] = list(met.union(items[i]))
                    if cut and found:
                        cleaned[i] = without(texts[i], found)

            for i, text in enumerate(texts):
                some.append(text.translate(PLAIN).split() if text else [])
                n_words.append(len(some[-1]))
                size += len(some[-1])
                if size > SHARD_WORDS or i == len(texts) - 1:
                    finish(i + 1 - len(some), some)
                    some, size = [], 0
            made = {"n_words": n_words, "hit_spans": spans, "item_ids": items} | ({"text": cleaned} if cut else {})
            yield pa.RecordBatch.from_arrays(
                [pa.array(made[c], batch.schema.field(c).type) if c in made else batch.column(c) for c in names], names)

    return df.mapInArrow(search, ", ".join(f"`{c}` {t}" for c, t in types.items()))


def benchmark_overlap_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document also stands in benchmark items, and in which."""
    found = find_overlap(documents(spark, tables_dir).select("doc_id", "text"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    n_hit = F.aggregate("hit_spans", F.lit(0).cast("bigint"), lambda n, s: n + s["last"] - s["first"])
    names = F.array_sort(F.transform("item_ids", lambda i: i.cast("string")))
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("item_ids").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join(names, ",").cast("binary"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"), "hit_spans")
