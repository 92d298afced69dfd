"""Language identification: word scores from character sequences, narrowed by
script and smoothed over each text by a Viterbi path, so that mixed-language
texts are labelled span by span."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.shared import documents, within_bytes

UNDETERMINED = "und"
# First code point of each block range, and the script that it begins.
SCRIPTS = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0900, "devanagari"), (0x0980, "bengali"), (0x0A00, "indic"), (0x0E00, "thai"),
    (0x0E80, "other"), (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"),
    (0x1F00, "greek"), (0x2000, "other"), (0x3040, "kana"), (0x3100, "other"), (0x3400, "han"), (0xA000, "other"),
    (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "other"), (0x20000, "han"), (0x30000, "other"),
]
STARTS = np.array([s for s, _ in SCRIPTS])
SCRIPT_NAMES = sorted({s for _, s in SCRIPTS})
SCRIPT_OF_RANGE = np.array([SCRIPT_NAMES.index(s) for _, s in SCRIPTS])
TABLE_BITS = 17
# Labelled texts of fewer letters do not show how likely a language's letters are.
MEASURED_LETTERS = 100
# The score of a word in a language that does not use its script.
OTHER_SCRIPT = -1e7


@cache
def letters() -> np.ndarray:
    """Which code points are letters."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


@dataclass
class Words:
    """The words (runs of letters) of several texts joined together."""

    features: np.ndarray  # table rows of the character sequences at each letter
    starts: np.ndarray  # where each word's features start
    sizes: np.ndarray  # letters of each word
    scripts: np.ndarray
    text: np.ndarray  # the text of each word


def split_words(texts: list[str]) -> Words:
    joined = "\0".join(texts).lower()
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    at = np.flatnonzero(letters()[points])
    # A sequence of three code points, with non-letters as one boundary mark.
    c = np.zeros(len(points) + 2, np.uint64)
    c[at + 1] = points[at]
    key = (c[at] * np.uint64(0x9E3779B97F4A7C15)) ^ (c[at + 1] * np.uint64(0xC2B2AE3D27D4EB4F)) ^ (c[at + 2] * np.uint64(0x165667B19E3779F9))
    features = ((key ^ (key >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(64 - TABLE_BITS)).astype(np.int32)
    starts = np.flatnonzero(np.diff(at, prepend=-2) > 1)
    scripts = SCRIPT_OF_RANGE[np.searchsorted(STARTS, points[at[starts]], "right") - 1]
    ends = np.flatnonzero(points == 0) if len(texts) > 1 else np.empty(0, np.int64)
    return Words(features, starts, np.diff(starts, append=len(at)), scripts, np.searchsorted(ends, at[starts]))


@dataclass
class LanguageModel:
    languages: list[str]
    table: np.ndarray  # log-probability of each sequence, by language
    allowed: np.ndarray  # script x language: whether the language uses it
    switch: float = 12.0
    floors: np.ndarray | None = None  # the least log-likelihood a letter of texts in each language

    @classmethod
    def fit(cls, texts: list[str], langs: list[str], switch: float = 12.0) -> LanguageModel:
        names = sorted(set(langs))
        counts = np.zeros((len(names), 1 << TABLE_BITS))
        scripts = np.zeros((len(names), len(SCRIPT_NAMES)))
        for text, lang in zip(texts, langs, strict=True):
            words, k = split_words([text.replace("\0", " ")]), names.index(lang)
            counts[k] += np.bincount(words.features, minlength=1 << TABLE_BITS)
            scripts[k] += np.bincount(words.scripts, words.sizes, len(SCRIPT_NAMES))
        total = counts.sum(1, keepdims=True)
        table = np.log((counts + 0.1) / (total + 0.1 * (1 << TABLE_BITS)))
        # Each text is measured by what the others of its language teach.
        likely: list[list[float]] = [[] for _ in names]
        for text, lang in zip(texts, langs, strict=True):
            found, k = split_words([text.replace("\0", " ")]).features, names.index(lang)
            if len(found) >= MEASURED_LETTERS:
                rows, own = np.unique(found, return_counts=True)
                rest = np.log((counts[k, rows] - own + 0.1) / (total[k] - len(found) + 0.1 * (1 << TABLE_BITS)))
                likely[k].append(float((rest * own).sum() / len(found)))
        # Two below all but the oddest hundredth, as some labels are wrong.
        floors = np.array([np.percentile(x, 1) - 2 if x else -np.inf for x in likely])
        return cls(names, np.ascontiguousarray(table.T, np.float32), (scripts >= 0.01 * scripts.sum(1, keepdims=True)).T & (scripts.T > 0), switch, floors)

    def word_scores(self, words: Words) -> np.ndarray:
        """Log-likelihood of each word by language; languages that do not use
        its script are out, unless no language does."""
        if not len(words.starts):
            return np.zeros((0, len(self.languages)), np.float32)
        scores = np.add.reduceat(self.table[words.features], words.starts, axis=0)
        allowed = self.allowed[words.scripts]
        unknown = ~allowed.any(1)
        scores[~allowed] = OTHER_SCRIPT
        scores[unknown] = 0
        return scores

    def paths(self, scores: list[np.ndarray]) -> list[np.ndarray]:
        """The best language of each word of several texts, where each change
        of language costs ``switch``. All texts take each step together."""
        order = sorted(range(len(scores)), key=lambda k: -len(scores[k]))
        sizes = np.array([len(scores[k]) for k in order])
        flat, first = np.concatenate([scores[k] for k in order]), np.cumsum(sizes) - sizes
        came = np.empty(flat.shape, np.int16)
        own = np.arange(len(self.languages), dtype=np.int16)
        best = np.zeros((len(order), len(self.languages)), np.float64)
        active = np.searchsorted(-sizes, -np.arange(1, sizes[0] + 1), "right")
        for t, n in enumerate(active):
            top = best[:n].argmax(1)
            changed = best[np.arange(n), top][:, None] - self.switch
            stay = best[:n] >= changed
            came[first[:n] + t] = np.where(stay, own, top[:, None])
            best[:n] = np.where(stay, best[:n], changed) + flat[first[:n] + t]
        labels, state = np.empty(len(flat), np.int16), best.argmax(1)
        for t in range(sizes[0] - 1, -1, -1):
            n = active[t]
            where = first[:n] + t
            labels[where] = state[:n]
            state[:n] = came[where, state[:n]]
        out: list = [None] * len(scores)
        for k, a, n in zip(order, first, sizes, strict=True):
            out[k] = labels[a : a + n]
        return out

    def fits(self, main: int, scores: np.ndarray, sizes: np.ndarray) -> bool:
        """Whether a text is in a known language, from its words' scores: half
        its letters or more are in scripts of their languages, and those are
        about as likely as in labelled texts. Short texts vary more."""
        known = (scores < 0) & (scores != OTHER_SCRIPT)
        n = sizes[known].sum()
        if 2 * n < sizes.sum():
            return False
        return self.floors is None or scores[known].sum() / n >= self.floors[main] - 10 / np.sqrt(n)

    def label(self, texts: list[str | None], chars: int = 250_000) -> list[tuple[str, float, list[tuple[str, int]], bool]]:
        """For each text its main language, a confidence from 0 to 1, its spans
        as (language, letters), and whether it fits a known language.

        The main language covers most letters. The confidence is that share
        times the probability that the language beats the others over its own
        spans. A text without letters is undetermined.
        """
        found: list = [(UNDETERMINED, 0.0, [], False)] * len(texts)
        mixed: list[tuple[int, np.ndarray, np.ndarray]] = []

        def conclude(i: int, path: np.ndarray, sizes: np.ndarray, own: np.ndarray) -> None:
            cuts = np.flatnonzero(np.diff(path, prepend=-1))
            letters_in = np.add.reduceat(sizes, cuts)
            by = np.bincount(path[cuts], letters_in, len(self.languages))
            main = int(by.argmax())
            total = own[path == main].sum(0, dtype=np.float64)
            sure = 1 / np.exp(np.minimum(total - total[main], 50)).sum()
            found[i] = (self.languages[main], float(by[main] / by.sum() * sure),
                        [(self.languages[p], int(n)) for p, n in zip(path[cuts], letters_in, strict=True)],
                        bool(self.fits(main, own[np.arange(len(path)), path], sizes)))

        def score(some: list[int]) -> None:
            words = split_words([texts[i].replace("\0", " ") for i in some])
            scores = self.word_scores(words)
            cuts = np.searchsorted(words.text, np.arange(len(some) + 1))
            for i, a, b in zip(some, cuts, cuts[1:]):
                if a == b:
                    continue
                own, sizes = scores[a:b].astype(np.float64), words.sizes[a:b]
                total = own.sum(0)
                main = int(total.argmax())
                # If no stretch of words gains a switch by another language,
                # the best path stays with the main one.
                ahead = np.cumsum(own - own[:, [main]], axis=0)
                lowest = np.minimum(np.minimum.accumulate(ahead, axis=0), 0)
                if (ahead[0] < self.switch).all() and (ahead[1:] - lowest[:-1] < self.switch).all():
                    conclude(i, np.full(b - a, main), sizes, own)
                else:
                    mixed.append((i, own.astype(np.float32), sizes))

        some, size = [], 0
        for i, text in enumerate(texts):
            if text:
                some.append(i)
                size += len(text)
            if some and (size > chars or i == len(texts) - 1):
                score(some)
                some, size = [], 0
        if some:
            score(some)
        if mixed:
            for (i, own, sizes), path in zip(mixed, self.paths([m[1] for m in mixed]), strict=True):
                conclude(i, path, sizes, own)
        return found


def fit_languages(labelled: DataFrame, per_language: int = 500, rows_in_all: int = 50_000, text_bytes: int = 16 << 20) -> LanguageModel:
    """Fit on a bounded sample of whole texts with a lang: about
    ``per_language`` rows of every language, fewer where there are so many
    languages that these would be more than ``rows_in_all``, or where texts are
    so long that they pass ``text_bytes``. Rows are drawn by a hash of their
    text, so equal tables give equal models."""
    rows = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("text", "lang")
    counts = rows.groupBy("lang").count().collect()
    if not counts:
        return LanguageModel([], np.zeros((1 << TABLE_BITS, 0), np.float32), np.zeros((len(SCRIPT_NAMES), 0), bool))
    wanted = max(1, min(per_language, rows_in_all // len(counts)))
    shares = rows.sparkSession.createDataFrame([(r["lang"], 1.0 if r["count"] <= wanted else wanted / r["count"]) for r in counts], "lang string, share double")
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000_007)) / 1_000_000_007
    drawn = rows.withColumn("draw", draw).join(F.broadcast(shares), "lang").where("draw < share")
    # A language whose few rows all miss its share is learnt from its first.
    missed = {r["lang"] for r in counts} - {r["lang"] for r in drawn.select("lang").distinct().collect()}
    if missed:
        drawn = drawn.union(rows.where(F.col("lang").isin(list(missed))).groupBy("lang").agg(F.min("text").alias("text")).selectExpr(
            "lang", "text", "0.0 as draw", "1.0 as share").select(drawn.columns))
    got = sorted((r["lang"], r["text"]) for r in within_bytes(drawn, "lang", "draw", text_bytes).select("lang", "text").collect())
    return LanguageModel.fit([t for _, t in got], [lang for lang, _ in got])


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with lang_pred, lang_score, lang_spans (language and letters
    of each span in order) and lang_fits (whether the text is in a language
    that the model knows, rather than only nearest to it). Null texts, texts without letters, and every text
    where the model knows no language, are "und" with score 0 and do not fit. Columns of
    those names in ``docs`` are replaced."""
    new = ["lang_pred", "lang_score", "lang_spans", "lang_fits"]
    docs = docs.drop(*new)
    names = [*docs.columns, *new]
    span = pa.struct([("lang", pa.string()), ("letters", pa.int64())])

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(k, 2000) for b in batches for k in range(0, b.num_rows, 2000)):
            texts = batch.column("text").to_pylist()
            found = model.label(texts) if model.languages else [(UNDETERMINED, 0.0, [], False)] * len(texts)
            lang, score, spans, fits = zip(*found) if found else ((), (), (), ())
            spans = [[{"lang": a, "letters": n} for a, n in s] for s in spans]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(spans, pa.list_(span)), pa.array(fits, pa.bool_())],
                names)

    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(label, f"{types}, lang_pred string, lang_score double, lang_spans array<struct<lang:string,letters:bigint>>, lang_fits boolean")


def held_out(folds: int, fold: int) -> Column:
    """Whether a document is kept from training, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def language_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of them."""
    docs = documents(spark, tables_dir).withColumn("held_out", held_out(4, 2))
    model = fit_languages(docs.where("not held_out"))
    return identify(docs.select("doc_id", "held_out", "text"), model).select(
        "doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"), "lang_spans")
