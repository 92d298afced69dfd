"""Removal of sentences, lines or paragraphs that already stand in an earlier
document, by digests of their normalised text."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.shared import documents, stored

# Each matches one unit with its end mark; together the units cover the text.
UNITS = {
    "sentence": re.compile(r"[^\n.!?]*(?:[.!?]+|\n|$)"),
    "line": re.compile(r"[^\n]*(?:\n|$)"),
    "paragraph": re.compile(r"(?:[^\n]|\n(?!\s*\n))*(?:\n\s*|$)"),
}
NOT_WORD = re.compile(r"[\W_]+")


def units(docs: DataFrame, unit: str) -> DataFrame:
    """One row for each unit with a word: doc_id, unit_no, start and end (in
    characters), n_words, and a digest of its words in lower case."""
    key, pattern = docs.schema["doc_id"].dataType.simpleString(), UNITS[unit]
    names = ["doc_id", "unit_no", "start", "end", "n_words", "digest"]

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                part, rows = batch.slice(k, 500), []
                for i, text in enumerate(part.column("text").to_pylist()):
                    number = 0
                    for m in pattern.finditer(text or ""):
                        words = NOT_WORD.sub(" ", m[0]).strip().lower()
                        if words:
                            rows.append((i, number, m.start(), m.end(), words.count(" ") + 1, xxhash.xxh3_64_intdigest(words) - (1 << 63)))
                            number += 1
                i, *rest = zip(*rows, strict=True) if rows else [()] * 6
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(i, pa.int64())), *(pa.array(c, pa.int32()) for c in rest[:4]), pa.array(rest[4], pa.int64())], names)

    return docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(
        split, f"doc_id {key}, unit_no int, start int, end int, n_words int, digest bigint")


def repeated_spans(docs: DataFrame, unit: str = "sentence", min_words: int = 20) -> DataFrame:
    """(doc_id, spans) for documents with units that already stand earlier.

    The occurrence with the smallest (doc_id, place) stays; all others are
    repeats. Neighbouring repeats form one span (start, end, n_words, first_doc_id:
    the document that keeps its first unit), and spans under ``min_words``
    words are left alone, since single short sentences recur in texts that have
    nothing else in common. Null and empty texts have no units. A digest of any
    frequency is reduced to one row, and these rows are written before they
    meet the units again, so that the join can split a very common digest.
    """
    rows = stored(units(docs, unit), "units")
    first = stored(rows.groupBy("digest", "n_words").agg(F.min(F.struct("doc_id", "unit_no")).alias("first"), F.count("*").alias("n"))
                   .where("n > 1").select("digest", "n_words", F.col("first.doc_id").alias("first_doc_id"), F.col("first.unit_no").alias("first_no")), "repeated_units")
    repeats = rows.join(first, ["digest", "n_words"]).where("doc_id <> first_doc_id or unit_no <> first_no")
    # Repeats in a row differ from their rank in the document by the same number.
    listed = repeats.groupBy("doc_id").agg(F.array_sort(F.collect_set(F.struct("unit_no", "start", "end", "n_words", "first_doc_id"))).alias("u"))
    runs = listed.select("doc_id", F.posexplode("u").alias("rank", "u")).groupBy("doc_id", (F.col("u.unit_no") - F.col("rank")).alias("run")).agg(
        F.min("u.start").alias("start"), F.max("u.end").alias("end"), F.sum("u.n_words").alias("n_words"),
        F.min_by("u.first_doc_id", "u.unit_no").alias("first_doc_id"))
    return runs.where(F.col("n_words") >= min_words).groupBy("doc_id").agg(
        F.array_sort(F.collect_list(F.struct("start", "end", "n_words", "first_doc_id"))).alias("spans"))


def without_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``docs`` with the text outside the spans, and removed: the spans with
    their places in the original text (empty if there are none)."""
    docs = docs.drop("removed")
    joined = docs.join(spans.withColumnRenamed("spans", "removed").hint("merge"), "doc_id", "left").select(
        *docs.columns, F.coalesce("removed", F.array().cast(spans.schema["spans"].dataType)).alias("removed"))
    names = joined.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for i, spans in enumerate(batch.column("removed").to_pylist()):
                if spans and texts[i] is not None:
                    edges = [0, *(e for s in spans for e in (s["start"], s["end"])), len(texts[i])]
                    texts[i] = "".join(texts[i][a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
            yield pa.RecordBatch.from_arrays([pa.array(texts, batch.column(c).type) if c == "text" else batch.column(c) for c in names], names)

    return joined.mapInArrow(cut, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in joined.schema))


def repeated_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one already has."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    return without_spans(docs, repeated_spans(docs)).select(
        "doc_id", F.size("removed").alias("n_removed"),
        F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, s: n + s["n_words"]).alias("words_removed"), "removed", "text")
