"""Exact removal of byte strings that also stand in an earlier document.

Suffixes are ordered only through the threshold length, by a radix sort from the
most significant digit on. Suffixes are first dealt to groups by the hash of a
short string that all occurrences of a repeated window share. Within a group
they are then ordered by their bytes, eight at a time. After each pass, suffixes
alone in their group can repeat nothing and drop out; the groups left at the end
are exactly the repeated windows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.shared import documents, hash_words, mixed, stored, stored_for_now, texts_as_bytes

GRAM = 24
LOW = (1 << 24) - 1


def stretches(text: bytes, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(digit, start, end) for each stretch of windows that share their first digit.

    A window's digit is the hash of its 24-byte string with the smallest hash,
    so equal windows have equal digits wherever they stand. start and end
    number the stretch's windows by their first bytes."""
    n = len(text) - window + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    factor = np.uint64(0x9E3779B97F4A7C15)
    h, sizes = mixed(np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1)), {}
    for size in (2, 4, 8, 16):
        half = size // 2
        h = h[:-half] * factor + (h[half:] ^ (h[half:] >> np.uint64(31)))
        sizes[size] = h
    h = mixed(sizes[16][: len(text) - GRAM + 1] * factor + sizes[8][16:])
    # The smallest hash of each window; its low bits tell where it stands.
    least = (h & ~np.uint64(LOW)) | (np.arange(len(h), dtype=np.uint64) & np.uint64(LOW))
    width, left = 1, window - GRAM + 1
    while 2 * width <= left:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    if width < left:
        least = np.minimum(least[: n], least[left - width :])
    at = np.arange(n)
    place = at + ((least.astype(np.int64) - at) & LOW)
    start = np.flatnonzero(np.diff(place, prepend=-1))
    return h[place[start]], start, np.append(start[1:], n)


def first_digits(docs: DataFrame, window: int, buckets: int) -> DataFrame:
    """(doc_id, start) of every stretch whose first digit occurs more than once.

    Each batch of documents deals its digits to buckets as packed arrays.
    Digits that a batch already holds twice are settled there, and only one
    marker of each goes on, so a passage in any share of the documents costs a
    bucket one entry a batch."""
    names = ["bucket", "digits", "docs", "starts"]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [stretches(t or b"", window) for t in texts_as_bytes(batch.column("text"))]
            digits = np.concatenate([f[0] for f in found])
            starts = np.concatenate([f[1] for f in found]).astype(np.int32)
            ids = np.repeat(batch.column("doc_id").to_numpy(zero_copy_only=False), [len(f[0]) for f in found])
            _, first, which, n = np.unique(digits, return_index=True, return_inverse=True, return_counts=True)
            again = n[which] > 1
            markers = first[n > 1]
            rows = [(-1 - int(ids[0]) % buckets if len(ids) else -1, digits[:0], ids[again], starts[again])]
            digits = np.concatenate([digits[~again], digits[markers]])
            ids = np.concatenate([ids[~again], ids[markers]])
            starts = np.concatenate([starts[~again], np.full(len(markers), -1, np.int32)])
            bucket = (digits % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
            rows += [(b, digits[o], ids[o], starts[o]) for b in range(buckets) if len(o := order[cuts[b] : cuts[b + 1]])]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.int32()), *(pa.array([r[k].tobytes() for r in rows], pa.binary()) for k in (1, 2, 3))], names)

    def pick(rows: pd.DataFrame) -> pd.DataFrame:
        ids = np.frombuffer(b"".join(rows["docs"]), np.int64)
        starts = np.frombuffer(b"".join(rows["starts"]), np.int32)
        if rows["bucket"].iloc[0] >= 0:
            _, which, n = np.unique(np.frombuffer(b"".join(rows["digits"]), np.uint64), return_inverse=True, return_counts=True)
            wanted = (n[which] > 1) & (starts >= 0)
            ids, starts = ids[wanted], starts[wanted]
        return pd.DataFrame({"doc_id": ids, "start": starts})

    return docs.mapInArrow(deal, "bucket int, digits binary, docs binary, starts binary").groupBy("bucket").applyInPandas(
        pick, "doc_id bigint, start int")


def repeated_suffixes(text: bytes, starts: np.ndarray, group: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Which of the suffixes at ``starts`` agree with another one of their group
    in their first ``window`` bytes, and a number for each such string.

    Every pass splits the groups by the next eight bytes; the last one may
    overlap the one before."""
    digits = np.ndarray(len(text) - 7, ">u8", text, strides=(1,))
    left = np.arange(len(starts))
    for depth in (*range(0, window - 8, 8), window - 8):
        values, digit = np.unique(digits[starts[left] + depth].astype(np.uint64), return_inverse=True)
        _, group, n = np.unique(group * len(values) + digit, return_inverse=True, return_counts=True)
        again = n[group] > 1
        left, group = left[again], group[again]
    return left, group


def earlier_windows(groups: DataFrame, window: int, at_once: int = 50_000) -> DataFrame:
    """``groups`` (digit, stretch, first, piece) with the column at in place of
    piece: the windows of the piece that also stand in another piece of the
    same digit whose first document is an earlier one."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            waiting = pa.concat_tables([t for t in (waiting, pa.Table.from_batches([batch])) if t is not None]).combine_chunks()
            if waiting.num_rows >= at_once:
                digits = waiting.column("digit").to_numpy()
                whole = int(np.searchsorted(digits, digits[-1]))
                if whole:
                    yield found(waiting.slice(0, whole))
                    waiting = waiting.slice(whole)
        if waiting is not None and waiting.num_rows:
            yield found(waiting)

    def found(rows: pa.Table) -> pa.RecordBatch:
        digit, first = (rows.column(c).to_numpy() for c in ("digit", "first"))
        pieces = rows.column("piece").to_pylist()
        sizes = np.array([len(p) for p in pieces])
        windows = sizes - window + 1
        piece = np.repeat(np.arange(len(pieces)), windows)
        at = np.arange(len(piece)) - np.repeat(np.cumsum(windows) - windows, windows)
        group = np.unique(digit, return_inverse=True)[1]
        again, same = repeated_suffixes(b"".join(pieces), (np.cumsum(sizes) - sizes)[piece] + at, group[piece], window)
        lowest = np.full(same.max(initial=-1) + 1, np.iinfo(np.int64).max)
        np.minimum.at(lowest, same, first[piece[again]])
        again = again[first[piece[again]] > lowest[same]]
        ends = np.concatenate([[0], np.cumsum(np.bincount(piece[again], minlength=len(pieces)))])
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(at[again], pa.int32()))
        return pa.RecordBatch.from_arrays([pa.array(digit), rows.column("stretch").combine_chunks(), pa.array(first), lists], ["digit", "stretch", "first", "at"])

    return groups.select("digit", "stretch", "first", "piece").repartition("digit").sortWithinPartitions("digit").mapInArrow(
        compare, "digit bigint, stretch bigint, first bigint, at array<int>")


def earlier_windows_apart(groups: DataFrame, window: int) -> DataFrame:
    """The same as ``earlier_windows``, with a row for each window, so that the
    pieces of one digit need not meet in one task."""
    places = F.sequence(F.lit(0), F.octet_length("piece") - window)
    windows = groups.select("digit", "stretch", "first", "piece", F.explode(places).alias("at")).select(
        "digit", "stretch", "first", "at", F.expr(f"substring(piece, at + 1, {window})").alias("window"))
    lowest = windows.groupBy("window").agg(F.min("first").alias("lowest"), F.count("*").alias("n")).where("n > 1").drop("n")
    partly = windows.join(lowest, "window").where("first > lowest").groupBy("digit", "stretch").agg(F.collect_set("at").alias("at"))
    return groups.drop("piece").join(partly, ["digit", "stretch"], "left").select("digit", "stretch", "first", "at")


def known_stretches(rows: DataFrame, window: int, crowded: int) -> DataFrame:
    """(digit, stretch, first, at) for each different stretch of ``rows``: its
    first document, and which of its windows stand in a still earlier one."""
    groups = rows.groupBy("digit", "stretch").agg(F.min("doc_id").alias("first"), F.min("piece").alias("piece"))
    with stored_for_now(groups, "stretch_groups") as groups:
        # Different stretches of one digit may still share single windows.
        many = stored(groups.groupBy("digit").count().where(F.col("count") > crowded).select("digit"), "crowded_digits")
        return stored(earlier_windows(groups.join(many, "digit", "left_anti"), window).union(
            earlier_windows_apart(groups.join(many, "digit", "left_semi"), window)), "known_stretches")


def repeated_bytes(docs: DataFrame, window: int = 50, crowded: int = 10_000, shares: int = 2) -> DataFrame:
    """(doc_id, text_crc, spans): the bytes of each document covered by a
    ``window``-byte string that also starts in a document of smaller doc_id.

    Spans (start, end) count UTF-8 bytes and may overlap. Matches never cross
    documents, and are judged on the input. doc_id must be an integer; rows
    without it take no part, and rows that share one are never compared with
    each other. ``window`` is at least 24. Up to ``crowded`` different stretches
    of text with one digit are compared in memory, more of them by a shuffle.
    """
    docs = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    wanted = stored(first_digits(docs, window, 16 + size // (16 << 20)).groupBy("doc_id").agg(F.collect_set("start").alias("starts")), "first_digits")

    def second_digits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(k, 2000) for b in batches for k in range(0, b.num_rows, 2000)):
            parts, pieces, crcs = [], [], []
            for text, wanted in zip(texts_as_bytes(batch.column("text")), batch.column("starts"), strict=True):
                digit, start, end = stretches(text, window)
                some = np.isin(start, wanted.values.to_numpy())
                parts.append((digit[some], start[some], end[some]))
                pieces += [text[a:b] for a, b in zip(start[some].tolist(), (end[some] + window - 1).tolist(), strict=True)]
                crcs.append(zlib.crc32(text))
            digit, start, end = (np.concatenate(c) for c in zip(*parts, strict=True))
            stretch, n = hash_words(pieces), [len(p[0]) for p in parts]
            # One copy of each piece is enough.
            order = np.lexsort((stretch, digit))
            again = np.zeros(len(order), bool)
            again[order[1:]] = (digit[order[1:]] == digit[order[:-1]]) & (stretch[order[1:]] == stretch[order[:-1]])
            for i in np.flatnonzero(again).tolist():
                pieces[i] = None
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(np.repeat(np.arange(len(n)), n))), pa.array(np.repeat(np.array(crcs, np.int64), n)),
                 pa.array(digit.view(np.int64)), pa.array(stretch.view(np.int64)), pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32)),
                 pa.array(pieces, pa.binary())], ["doc_id", "text_crc", "digit", "stretch", "start", "end", "piece"])

    rows = stored(docs.join(wanted.hint("merge"), "doc_id").mapInArrow(
        second_digits, "doc_id bigint, text_crc bigint, digit bigint, stretch bigint, start int, end int, piece binary"), "stretches")
    # Digits are compared in shares, so that the disks hold the shuffled pieces of one share only.
    known = [known_stretches(rows.where(F.pmod("digit", F.lit(shares)) == k), window, crowded) for k in range(shares)]
    known = reduce(DataFrame.union, known)
    whole = F.array(F.struct("start", (F.col("end") + window - 1).alias("end")))
    single = F.transform("at", lambda i: F.struct((F.col("start") + i).alias("start"), (F.col("start") + i + window).alias("end")))
    spans = rows.drop("piece").join(known, ["digit", "stretch"]).select(
        "doc_id", "text_crc", F.explode(F.when(F.col("doc_id") > F.col("first"), whole).otherwise(single)).alias("span"))
    return stored(spans.groupBy("doc_id", "text_crc").agg(F.array_sort(F.collect_set("span")).alias("spans")), "repeated_spans")


def cut_repeated_bytes(docs: DataFrame, window: int = 50) -> DataFrame:
    """doc_id, n_bytes, kept (the remaining bytes, which may cut a character)
    and removed (start and end of each maximal removed run) for every row of
    ``docs``. Null texts count as empty."""
    spans = repeated_bytes(docs, window).withColumnRenamed("doc_id", "id")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    joined = texts.join(spans.hint("merge"), (F.col("doc_id") == F.col("id")) & (F.crc32("text") == F.col("text_crc")), "left").select("doc_id", "text", "spans")
    key = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(k, 1000) for b in batches for k in range(0, b.num_rows, 1000)):
            texts, kept, removed = batch.column("text").to_pylist(), [], []
            for text, spans in zip(texts, batch.column("spans").to_pylist(), strict=True):
                runs: list[dict] = []
                for s in spans or []:
                    if runs and s["start"] <= runs[-1]["end"]:
                        runs[-1]["end"] = max(runs[-1]["end"], s["end"])
                    else:
                        runs.append(dict(s))
                edges = [0, *(e for r in runs for e in (r["start"], r["end"])), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
                removed.append(runs)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(t) for t in texts], pa.int64()), pa.array(kept, pa.binary()),
                 pa.array(removed, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))], ["doc_id", "n_bytes", "kept", "removed"])

    return joined.mapInArrow(cut, f"doc_id {key}, n_bytes bigint, kept binary, removed array<struct<start:int,end:int>>")


def repeated_windows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many bytes of each document repeat earlier ones, and what remains."""
    return cut_repeated_bytes(documents(spark, tables_dir)).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
