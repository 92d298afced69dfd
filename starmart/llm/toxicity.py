"""Toxicity scores of whole texts by a small convolutional classifier over
hashed word embeddings, trained in numpy on a bounded sample of labels."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.languages import held_out
from starmart.llm.shared import documents, hash_words, texts_as_bytes, within_bytes

BUCKETS = 1 << 20
WIDTHS = (1, 2, 3)
FILTERS = 8
DIMENSIONS = 8
CHUNK = 200_000
# Lower-cases A-Z and turns every other ASCII byte but digits into a space.
PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def word_buckets(words: list[bytes]) -> np.ndarray:
    """The hash buckets of each word, its first 4, 5 and 6 bytes and its last
    4; the parts let inflected and compound forms share what is learnt."""
    parts = [words, *([b"^" + w[:n] for w in words] for n in (4, 5, 6)), [w[-4:] + b"$" for w in words]]
    return np.stack([(hash_words(p) % np.uint64(BUCKETS)).astype(np.int32) for p in parts], axis=1)


@dataclass
class ToxicityModel:
    rows: np.ndarray  # bucket -> row of the embeddings; 0: not learnt
    embeddings: np.ndarray
    filters: list[np.ndarray]  # for each width: (width, dimensions, filters)
    bias: list[np.ndarray]
    output: np.ndarray
    offset: float
    languages: np.ndarray  # embedding row -> evidence for each language
    thresholds: np.ndarray  # the logit from which a language's text counts as toxic
    known: dict[bytes, int] = field(default_factory=dict)
    vectors: np.ndarray | None = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"known": {}, "vectors": None}

    def embed(self, words: list[bytes], remembered: int = 300_000) -> np.ndarray:
        """Word vectors (embedding, then language evidence), each distinct word worked out once."""
        size = self.embeddings.shape[1] + self.languages.shape[1]
        new = list(set(words).difference(self.known))
        if self.vectors is None or len(self.known) + len(new) > len(self.vectors):
            self.known, new = {}, list(set(words))
            self.vectors = np.empty((max(remembered, len(new)), size), np.float32)
        if new:
            rows, first = self.rows[word_buckets(new)], len(self.known)
            self.vectors[first : first + len(new)] = np.concatenate(
                [self.embeddings[rows].sum(1), self.languages[rows].sum(1)], axis=1)
            self.known.update(zip(new, range(first, first + len(new)), strict=True))
        return self.vectors[np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))]

    def pooled(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The largest response of each filter, at least 0, and where it was."""
        best, place = [], []
        for w, b in zip(self.filters, self.bias, strict=True):
            if len(x) < len(w):
                x = np.concatenate([x, np.zeros((len(w) - len(x), x.shape[1]), x.dtype)])
            n = len(x) - len(w) + 1
            z = sum(x[j : n + j] @ w[j] for j in range(len(w)))
            at = z.argmax(0)
            best.append(np.maximum(z[at, np.arange(z.shape[1])] + b, 0))
            place.append(at)
        return np.concatenate(best), np.concatenate(place)

    def logit(self, text: bytes | None) -> tuple[float, int]:
        """The raw score of a text and the language that its words speak for.
        Long texts are read in overlapping chunks, and pooled over all."""
        words = text.translate(PLAIN).split() if text else []
        d, top = self.embeddings.shape[1], np.zeros(len(self.output), np.float32)
        speaks = np.zeros(self.languages.shape[1])
        for k in range(0, len(words), CHUNK):
            x = self.embed(words[k : k + CHUNK + max(WIDTHS) - 1])
            top = np.maximum(top, self.pooled(x[:, :d])[0])
            speaks += x[:, d:].sum(0)
        return float(top @ self.output + self.offset), int(speaks.argmax()) if words else 0

    def score(self, text: bytes | None) -> float:
        """0 to 1; from 0.5 on the text counts as toxic for its language."""
        logit, lang = self.logit(text)
        return float(1 / (1 + np.exp(-np.clip(logit - self.thresholds[lang], -30, 30))))


def evidence(with_it: np.ndarray, without: np.ndarray, n_with: int, n_without: int) -> np.ndarray:
    """How strongly a bucket's documents lean to one class: the signed root of
    the log-likelihood ratio of its two document counts."""
    total = with_it + without
    expected = total * n_with / max(n_with + n_without, 1)
    rest = total - expected
    g = with_it * np.log(np.maximum(with_it, 1e-9) / np.maximum(expected, 1e-9)) + without * np.log(np.maximum(without, 1e-9) / np.maximum(rest, 1e-9))
    return np.sign(with_it - expected) * np.sqrt(np.maximum(2 * g, 0))


def train(texts: list[bytes], toxic: np.ndarray, langs: list[str], epochs: int = 4, rate: float = 0.05, seed: int = 7) -> ToxicityModel:
    """Fit the classifier on four fifths of the texts and calibrate thresholds on the rest.

    The first embedding dimension starts as each bucket's evidence for the
    toxic class, the others at random; all are then trained by gradient steps
    through the pooled positions. Buckets seen in fewer than three texts keep
    the zero vector. Each language's threshold has the fewest weighted errors
    among its own calibration texts; languages with under twenty texts of either
    class use the one of all texts.
    """
    rng = np.random.default_rng(seed)
    words = [t.translate(PLAIN).split() for t in texts]
    vocabulary = list({w for ws in words for w in ws})
    buckets, number = word_buckets(vocabulary), {w: i for i, w in enumerate(vocabulary)}
    ids = [np.fromiter(map(number.__getitem__, ws), np.int64, len(ws)) for ws in words]
    calibration = np.arange(len(texts)) % 5 == 4
    names = sorted(set(langs)) or [""]
    lang = np.array([names.index(x) for x in langs], np.int64)
    seen = np.zeros((2, BUCKETS))
    spoken = np.zeros((len(names), BUCKETS), np.float32)
    for i in np.flatnonzero(~calibration):
        own = np.unique(buckets[ids[i]])
        seen[int(toxic[i]), own] += 1
        spoken[lang[i], own] += 1
    active = np.flatnonzero(seen.sum(0) >= 3)
    rows = np.zeros(BUCKETS, np.int32)
    rows[active] = np.arange(1, len(active) + 1)
    n = np.bincount(toxic[~calibration].astype(int), minlength=2)
    embeddings = np.zeros((len(active) + 1, DIMENSIONS), np.float32)
    embeddings[1:] = rng.normal(0, 0.05, (len(active), DIMENSIONS))
    embeddings[1:, 0] = evidence(seen[1, active], seen[0, active], n[1], n[0]) / 5
    speech = np.zeros((len(active) + 1, len(names)), np.float32)
    share = np.log((spoken[:, active] + 0.5) / (spoken.sum(1, keepdims=True) + 1))
    speech[1:] = (share - share.mean(0)).T
    filters = [rng.normal(0, 0.1, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS]
    for f in filters:
        f[:, 0, : FILTERS // 2] += 1 / len(f)
    model = ToxicityModel(rows, embeddings, filters, [np.zeros(FILTERS, np.float32) for _ in WIDTHS],
                          np.full(FILTERS * len(WIDTHS), 0.1, np.float32), -1.0, speech, np.zeros(len(names)))
    own_rows = rows[buckets]
    weight = (n.sum() / 2 / np.maximum(n, 1))
    order = np.flatnonzero(~calibration & np.array([len(i) >= max(WIDTHS) for i in ids], bool))
    for epoch in range(epochs):
        step = rate / (1 + epoch)
        for i in rng.permutation(order):
            x = embeddings[own_rows[ids[i]]].sum(1)
            top, place = model.pooled(x)
            p = 1 / (1 + np.exp(-np.clip(top @ model.output + model.offset, -30, 30)))
            slope = np.float32(np.clip((p - toxic[i]) * weight[int(toxic[i])], -2, 2))
            back = slope * model.output * (top > 0)
            model.output -= step * slope * top / (1 + np.linalg.norm(top))
            model.offset -= step * float(slope)
            if abs(slope) < 0.01:
                continue
            for k, f in enumerate(filters):
                for c in np.flatnonzero(back[k * FILTERS : (k + 1) * FILTERS]):
                    at, g = place[k * FILTERS + c], back[k * FILTERS + c]
                    used = own_rows[ids[i][at : at + len(f)]]
                    change = g * f[:, :, c]
                    f[:, :, c] -= step * 0.1 * g * x[at : at + len(f)]
                    for r, d in zip(used, change, strict=True):
                        embeddings[r[r > 0]] -= step * 0.1 * d
                    model.bias[k][c] -= step * 0.1 * g
    logits, guessed = np.array([model.logit(texts[i]) for i in np.flatnonzero(calibration)]).reshape(-1, 2).T
    truth = toxic[calibration].astype(bool)
    common = best_threshold(logits, truth)
    for k in range(len(names)):
        own = guessed == k
        enough = min(truth[own].sum(), (~truth[own]).sum()) >= 20
        model.thresholds[k] = best_threshold(logits[own], truth[own]) if enough else common
    return model


def best_threshold(logits: np.ndarray, truth: np.ndarray) -> float:
    """The middle of the gap between neighbouring scores that leaves the lowest
    sum of both classes' error rates; 0 without both classes."""
    if truth.all() or not truth.any():
        return 0.0
    order = np.argsort(logits)
    s, t = logits[order], truth[order]
    missed = np.concatenate([[0], np.cumsum(t)]) / t.sum()
    false = 1 - np.concatenate([[0], np.cumsum(~t)]) / (~t).sum()
    edges = np.concatenate([[s[0] - 1], (s[1:] + s[:-1]) / 2, [s[-1] + 1]])
    errors = missed + false
    good = np.flatnonzero(errors <= errors.min() + 1e-12)
    return float(edges[good[len(good) // 2]])


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 2500, text_bytes: int = 64 << 20) -> ToxicityModel:
    """Fit on a bounded sample: about ``per_class`` toxic and twice as many
    other labelled documents, whole, or fewer of a class whose texts are so long
    that they pass ``text_bytes``. The sample is drawn by a hash of doc_id. ``docs`` may have a lang column, which
    serves only to calibrate thresholds."""
    labels = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    n = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000_007)) / 1_000_000_007
    wanted = F.when(F.col("toxic") == 1, per_class / max(n.get(1, 0), 1)).otherwise(2 * per_class / max(n.get(0, 0), 1))
    # At most six times per_class rows, whatever the size of the tables.
    picked = labels.where(draw < wanted).limit(6 * per_class)
    lang = F.coalesce("lang", F.lit("")) if "lang" in docs.columns else F.lit("")
    texts = docs.where("text is not null").select("doc_id", "text", lang.alias("lang"))
    found = texts.join(F.broadcast(picked), "doc_id").withColumn("draw", draw)
    rows = within_bytes(found, "toxic", "draw", text_bytes).limit(6 * per_class).collect()
    rows = sorted(rows, key=lambda r: (str(r["doc_id"]), r["text"]))
    return train([r["text"].encode() for r in rows], np.array([r["toxic"] for r in rows], np.int64), [r["lang"] for r in rows])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` without text, with toxicity (0 to 1). Null and empty texts get
    the score of a text without any telling word."""
    kept = [c for c in docs.columns if c not in ("text", "toxicity")]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(t) for t in texts_as_bytes(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(scores, pa.float64())], [*kept, "toxicity"])

    types = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in kept)
    return docs.mapInArrow(score, f"{types}toxicity double")


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learnt from four fifths of the labels."""
    docs = documents(spark, tables_dir).withColumn("held_out", held_out(5, 0))
    model = fit_toxicity(docs.where("not held_out"), spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return score_toxicity(docs.select("doc_id", "held_out", "text"), model).select(
        "doc_id", "held_out", F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
