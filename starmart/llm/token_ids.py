"""Token ids of document texts, and a columnar ORC token file format that can
be read stripe by stripe and looked up by document id."""

from __future__ import annotations

import json
import os
import struct
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.shared import documents
from starmart.session import fresh_root

# The split pattern of byte-level BPE tokenizers.
PIECES = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# Their vocabularies write each byte as one visible character: itself if
# printable in Latin-1, else the next free one from 256 upwards.
_visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_CHARS = {b: 256 + k for k, b in enumerate(b for b in range(256) if b not in _visible)}
SPACE = chr(BYTE_CHARS[32])
# Below this character every version of Unicode has the same letters.
LATIN_END = "\u0250"


class OddSpaces(Exception):
    """A chunk is empty or begins with white space, so its text cannot be split at spaces."""


class PieceIds(dict):
    """The ids of each piece of the pre-tokenizer, merged when first asked for."""

    def __init__(self, merge: Callable) -> None:
        self.merge = merge

    def __missing__(self, piece: str) -> bytes:
        ids = self[piece] = self.merged(piece)
        return ids

    def merged(self, piece: str) -> bytes:
        if piece.isascii() and piece.isprintable():
            visible = piece.replace(" ", SPACE)
        else:
            visible = piece.encode().decode("latin-1").translate(BYTE_CHARS)
        ids = [t.id for t in self.merge(visible)]
        return struct.pack(f"<{len(ids)}I", *ids)


class ChunkIds(dict):
    """The ids of a space and the chunk after it, put together when first asked for."""

    def __init__(self, pieces: PieceIds) -> None:
        self.pieces = pieces

    def __missing__(self, chunk: str) -> bytes:
        latin = bool(chunk) and max(chunk) < LATIN_END
        if latin and chunk.isalpha():
            ids = self.pieces.merged(" " + chunk)
        elif latin and chunk.isprintable() and chunk[:-1].isalpha():
            # A word and a mark or digit after it, which is a piece of its own.
            ids = self[chunk[:-1]] + self.pieces[chunk[-1]]
        elif not chunk or chunk[0].isspace():
            raise OddSpaces
        else:
            ids = b"".join(map(self.pieces.__getitem__, PIECES.findall(" " + chunk)))
        self[chunk] = ids
        return ids


class TextEncoder:
    """Token ids of texts as little-endian 32-bit bytes, by the tokenizers library.

    Byte-level BPE never merges across a space between two non-space
    characters, nor across the pieces of its pre-tokenizer. With such a
    tokenizer each distinct space-delimited chunk is split once and each
    distinct piece merged once; the ids of a text are put together from these
    tables. A text with other white-space runs, one that may hold an added
    token, and every text of another kind of tokenizer is encoded as a whole;
    the ids are the same either way. ``remembered`` bounds either table.
    """

    def __init__(self, path: str, remembered: int = 600_000) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        pre = spec.get("pre_tokenizer") or {}
        self.by_chunk = (
            spec["model"]["type"] == "BPE" and not spec.get("normalizer") and not spec.get("post_processor")
            and pre.get("type") == "ByteLevel" and pre.get("use_regex", True) and not pre.get("add_prefix_space")
        )
        self.added = [t["content"] for t in spec.get("added_tokens", [])]
        self.remembered = remembered
        self.pieces = PieceIds(self.tokenizer.model.tokenize)
        self.chunks = ChunkIds(self.pieces)

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def one(self, text: str) -> bytes:
        if not self.by_chunk or any(a in text for a in self.added):
            return self.whole(text)
        head, *rest = text.split(" ")
        try:
            return b"".join([*map(self.pieces.__getitem__, PIECES.findall(head)), *map(self.chunks.__getitem__, rest)])
        except OddSpaces:
            return self.whole(text)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; null counts as empty."""
        for table in (self.chunks, self.pieces):
            if len(table) > self.remembered:
                table.clear()
        return [self.one(text) if text else b"" for text in texts]


_encoders: dict[str, TextEncoder] = {}


def encoder(path: str) -> TextEncoder:
    """One encoder for each tokenizer file and worker process."""
    if path not in _encoders:
        _encoders[path] = TextEncoder(path)
    return _encoders[path]


def id_lists(encoded: list[bytes]) -> pa.ListArray:
    """Encoded texts as a list<int32> array."""
    offsets = np.concatenate([[0], np.cumsum([len(e) // 4 for e in encoded])])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(encoded), "<i4"), pa.int32()))


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 0) -> None:
    """Write the ids of every text, each followed by ``end_id``, as ORC files in
    ascending doc_id order.

    Rows: doc_id, file_no, ids_before (ids in the same file before this
    document), n_tokens and ids. ORC stores the ids run-length encoded; row
    indexes and Bloom filters on doc_id let a reader skip stripes and row
    groups, and stripes are read in parallel. Null and empty texts hold only
    the end id; rows without doc_id come first; repeated ids are all kept, in
    the order of their texts.
    """
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc, file_no, before = encoder(tokenizer_path), TaskContext.get().partitionId(), 0
        for batch in batches:
            for k in range(0, batch.num_rows, 1000):
                part = batch.slice(k, 1000)
                ids = [i + end for i in enc.encode(part.column("text").to_pylist())]
                n = np.array([len(i) // 4 for i in ids], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([file_no] * len(ids), pa.int32()),
                     pa.array(before + np.cumsum(n) - n), pa.array(n), id_lists(ids)],
                    ["doc_id", "file_no", "ids_before", "n_tokens", "ids"])
                before += int(n.sum())

    key = docs.schema["doc_id"].dataType.simpleString()
    (docs.select("doc_id", "text", F.xxhash64("text").alias("tie"))
        .repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
        .mapInArrow(encode, f"doc_id {key}, file_no int, ids_before bigint, n_tokens bigint, ids array<int>")
        .write.option("orc.create.index", "true").option("orc.row.index.stride", "2000")
        .option("orc.bloom.filter.columns", "doc_id").option("orc.bloom.filter.fpp", "0.01")
        .option("compression", "zstd").orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids of
    every document in token files. Only the ids wanted are decoded: a filter on
    doc_id prunes stripes and row groups."""
    files = spark.read.orc(path)
    sizes = files.groupBy("file_no").agg(F.sum("n_tokens").alias("size"))
    # One row for each file.
    before = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("file_no", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("file_start"))
    return files.join(F.broadcast(starts), "file_no").select(
        "doc_id", (F.col("file_start") + F.col("ids_before")).alias("start"), "n_tokens", "ids")


def ids_checksum(rows: DataFrame) -> DataFrame:
    """``rows`` with its ids column replaced by ids_crc32, the unsigned CRC-32
    of the ids as little-endian unsigned 32-bit integers."""
    kept = [c for c in rows.columns if c != "ids"]

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            values, ends = ids.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False), ids.offsets.to_pylist()
            sums = [zlib.crc32(values[a:b]) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(sums, pa.int64())], [*kept, "ids_crc32"])

    types = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in kept)
    return rows.mapInArrow(check, f"{types}, ids_crc32 bigint")


def token_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token files of all documents, then read back each document's
    place, length and checksum."""
    path = fresh_root(spark, "tokens")
    write_token_files(documents(spark, tables_dir), path, os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.json")
    return ids_checksum(read_token_files(spark, path))
