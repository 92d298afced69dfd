"""Corpus operators against brute force and round trips, on small texts made up
for the tests, with null, empty, short and repeated ones among them."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from starmart.llm.benchmark_overlap import find_overlap
from starmart.llm.languages import fit_languages, identify
from starmart.llm.near_duplicates import near_duplicates
from starmart.llm.packing import cut_pieces, place_pieces
from starmart.llm.quality_rules import chance_of_at_most, measured, with_verdicts
from starmart.llm.repeated_passages import repeated_spans, without_spans
from starmart.llm.repeated_windows import cut_repeated_bytes, repeated_bytes, repeated_suffixes
from starmart.llm.shared import stored
from starmart.llm.token_ids import ids_checksum, read_token_files, write_token_files
from starmart.llm.toxicity import fit_toxicity, score_toxicity

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(3, 7))) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(3)
    base = [sentence(rng, 60) for _ in range(12)]
    near = [b.replace(b.split()[30], "changed") for b in base[:5]]
    mixed = [f"{sentence(rng, 20)} {base[0][:160]} {sentence(rng, 9)}\n{base[1]}" for _ in range(4)]
    return [*base, *near, *mixed, base[2], None, "", " \n\t", "two words", "two words", "é ü x  y " * 40]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return stored(spark.createDataFrame([(i, t, "xx", None, 0) for i, t in enumerate(texts)], SCHEMA), "test_docs").repartition(3)


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.json"


def ids_of(tokenizer: str, text: str | None) -> list[int]:
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer).encode(text or "", add_special_tokens=False).ids


def test_near_duplicates(docs, texts):
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicates(docs).collect()}
    assert got == {i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)}


def test_repeated_windows(docs, texts):
    seen, expected = set(), {}
    for i, t in enumerate(texts):
        b = (t or "").encode()
        windows = [b[k : k + 50] for k in range(len(b) - 49)]
        hit = {k + d for k, w in enumerate(windows) if w in seen for d in range(50)}
        seen.update(windows)
        expected[i] = bytes(x for k, x in enumerate(b) if k not in hit)
    assert {r["doc_id"]: bytes(r["kept"]) for r in cut_repeated_bytes(docs).collect()} == expected
    # Digits with many stretches are compared by a shuffle; the bytes found are the same.
    covered = [{r["doc_id"]: {k for s in r["spans"] for k in range(s["start"], s["end"])} for r in repeated_bytes(docs, crowded=n).collect()} for n in (1, 10_000)]
    assert covered[0] == covered[1] and sum(map(len, covered[0].values())) == sum(len((t or "").encode()) - len(expected[i]) for i, t in enumerate(texts))


def test_repeated_windows_of_no_documents(docs):
    assert cut_repeated_bytes(docs.where("false")).collect() == []
    assert {bytes(r["kept"]) for r in cut_repeated_bytes(docs.withColumn("text", F.lit(None).cast("string"))).collect()} == {b""}


def test_windows_in_byte_order():
    text = b"abcdefghijklmnop" * 3
    which, same = repeated_suffixes(text + b"q" * 16, np.arange(33), np.zeros(33, np.int64), 16)
    assert which.tolist() == [*range(33)] and same.tolist() == [k % 16 for k in range(33)]


def test_token_files_round_trip(spark, docs, texts, tokenizer, scratch):
    write_token_files(docs, f"{scratch}/tokens", tokenizer)
    rows = read_token_files(spark, f"{scratch}/tokens").orderBy("doc_id")
    at = 0
    for r, sums, t in zip(rows.collect(), ids_checksum(rows).orderBy("doc_id").collect(), texts, strict=True):
        ids = [*ids_of(tokenizer, t), 0]
        assert (r["start"], r["n_tokens"], r["ids"]) == (at, len(ids), ids)
        assert sums["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        at += len(ids)


def test_packing_loses_nothing(docs, texts, tokenizer):
    rows = place_pieces(stored(cut_pieces(docs, tokenizer, capacity=100), "test_pieces"), capacity=100).collect()
    sequences: dict[int, list] = {}
    for r in sorted(rows, key=lambda r: r["offset"]):
        own = sequences.setdefault(r["sequence_id"], [])
        assert r["offset"] == len(own)
        own += r["ids"]
    assert max(map(len, sequences.values())) <= 100
    for i, t in enumerate(texts):
        pieces = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        assert [x for p in pieces for x in p["ids"]] == [*ids_of(tokenizer, t), 2]
        assert all(p["length"] == 100 for p in pieces[1:])


def test_benchmark_overlap(spark, docs, texts):
    items = spark.createDataFrame([(7, " ".join(texts[0].split()[5:25]).upper()), (8, "two words"), (9, None), (9, "")], "item_id bigint, text string")
    got = {r["doc_id"]: r for r in find_overlap(docs, items, cut=True).collect()}
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    phrase = word.findall(" ".join(texts[0].split()[5:25]).lower())
    for i, t in enumerate(texts):
        words, hit = word.findall((t or "").lower()), set()
        for p in [phrase[k : k + 10] for k in range(len(phrase) - 9)] + [["two", "words"]]:
            hit |= {k + d for k in range(len(words)) if words[k : k + len(p)] == p for d in range(len(p))}
        assert {k for s in got[i]["hit_spans"] for k in range(s["first"], s["last"])} == hit
        assert word.findall((got[i]["text"] or "").lower()) == [w for k, w in enumerate(words) if k not in hit]


def test_repeated_passages_keep_offsets(docs, texts):
    got = {r["doc_id"]: r for r in without_spans(docs, repeated_spans(docs)).collect()}
    assert not got[0]["removed"] and got[0]["text"] == texts[0]
    assert got[21]["text"] == "" and got[21]["removed"][0]["first_doc_id"] == 2
    assert texts[1] not in got[17]["text"] and got[22]["text"] is None


def edited(rng: random.Random, line: str, edits: int) -> str:
    """``line`` with single words replaced, dropped or added at even distances."""
    words = line.split()
    for at in sorted((int((e + 0.5) * len(words) / edits) for e in range(edits)), reverse=True):
        words[at : at + 1] = rng.choice([["swapped"], [], [words[at], "added"]])
    return " ".join(words)


def test_quality_counts_and_bounds(spark, docs):
    counts = {r["doc_id"]: r for r in measured(docs).collect()}
    assert counts[22]["n_words"] == counts[24]["n_words"] == 0 and counts[25]["word_chars"] == 8
    repeated = spark.createDataFrame([(1, "a b c d e f a b c d e #\nx\nx\n", "xx")], "doc_id bigint, text string, lang string")
    r = measured(repeated).first()
    assert (r["n_words"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (14, 1, 1, 10)
    p = spark.range(1).select(chance_of_at_most(F.lit(2), F.lit(100), 0.1)).first()[0]
    assert p == pytest.approx(0.00194488, rel=1e-4)
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    assert {r["kept"] for r in with_verdicts(measured(docs), labels).where("not base_failed").collect()} == {True}


def test_quality_rules_hold_for_languages_with_few_labels(spark):
    rng = random.Random(13)
    rows = [(i, sentence(rng, 30) + (" # $ % |" * 5 if i % 5 == 0 else ""), f"l{i % 4}") for i in range(1200)]
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i, _, _ in rows], "doc_id bigint, quality int")
    verdicts = with_verdicts(measured(spark.createDataFrame(rows, "doc_id bigint, text string, lang string")), labels)
    assert {r["doc_id"] for r in verdicts.where("kept").collect()} == {i for i in range(1200) if i % 5}


def test_classifiers_on_held_out_rows(spark):
    rng = random.Random(5)
    rows = []
    for i in range(400):
        toxic = i % 4 == 0
        words = [rng.choice("the and with from that have this".split() if i % 2 else "der und mit von dass haben dies".split()) for _ in range(40)]
        if toxic:
            words[rng.randrange(40)] = "scum" + rng.choice(["bag", "ball", "my"])
        rows.append((i, " ".join(words), "en" if i % 2 else "de", int(toxic)))
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, toxic int")
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "123 !")], "doc_id bigint, text string")
    model = fit_languages(table.where("doc_id < 300"))
    test = table.where("doc_id >= 300")
    assert all(r["lang"] == r["lang_pred"] for r in identify(test, model).collect())
    assert {(r["lang_pred"], r["lang_score"]) for r in identify(odd, model).collect()} == {("und", 0.0)}
    toxicity = fit_toxicity(table.where("doc_id < 300").drop("toxic"), table.select("doc_id", "toxic"))
    right = [(r["toxicity"] >= 0.5) == bool(r["toxic"]) for r in score_toxicity(test, toxicity).collect()]
    assert sum(right) >= 95
    assert all(0 <= r["toxicity"] < 0.5 for r in score_toxicity(odd, toxicity).collect())
