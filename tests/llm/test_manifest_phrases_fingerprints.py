"""Manifest, collocations and fingerprints against plain Python versions, on
small texts made up for the tests, with null, empty, repeated and odd rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from starmart.llm import fingerprints, manifest, phrases
from starmart.llm.shared import stored

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, tree string, n bigint, print bigint"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(5)
    words = ["the", "of", "New", "york", "city", "é", "big|", "x\x00y", "red", "sea", "a1", "co op"]
    texts = [rng.choice(["  ", " ", ". "]).join(rng.choices(words, k=rng.randint(3, 40))) + rng.choice(["", " New York City!", "\nRed sea,"])
             for _ in range(150)]
    base = " ".join(f"w{i}" for i in range(400))
    texts += [base.replace(f"w{i} ", f"v{i} ") for i in range(40)] + [None, "", " \t\n", "two words", "two words", texts[0], "word " * 50_000]
    langs = ["en", "de", None, "=x", "", "fr\n"]
    lone = [(10_000, "Alone", "zz", None, None)]
    made = [(7 * i % 1999, t, langs[min(i % 9, 5)], None if i % 5 else "web", i) for i, t in enumerate(texts)] + lone
    return [(*r, "extra", 1, 2) for r in made]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return stored(spark.createDataFrame(rows, SCHEMA), "test_docs").repartition(5)


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple, lower: bool = False) -> str:
    doc, text, lang, source, n = row[:5]
    if lower and text is not None:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text)
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc, source, lang, n, text)))


def folded(level: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The last digest over a list, and each member's siblings by level."""
    paths, at = [[] for _ in level], list(range(len(level)))
    while len(level) > 1:
        for i, p in enumerate(at):
            run = level[p - p % 8 : p - p % 8 + 8]
            paths[i].append(("".join(run[: p % 8]), "".join(run[p % 8 + 1 :])))
            at[i] = p // 8
        level = [sha(*level[k : k + 8]) for k in range(0, len(level), 8)]
    return level[0], paths


def test_manifest(docs, rows):
    trees = {}
    for r in sorted(rows, key=lambda r: r[0]):
        trees.setdefault((r[2] is not None, (r[2] or "").encode()), []).append(r)
    tops = {k: folded([leaf(r) for r in v]) for k, v in trees.items()}
    root, upper = folded([tops[k][0] for k in sorted(tops)])
    want = {}
    for (key, members), above in zip(sorted(trees.items()), upper):
        for r, path in zip(members, tops[key][1]):
            want[r[0]] = (leaf(r), tops[key][0], root, path + above, leaf(r, lower=True))
    lower = F.translate("text", manifest.ascii_uppercase, manifest.ascii_lowercase)
    got = manifest.manifest(docs, {"text": lower}).withColumn("back", manifest.fold(F.col("leaf"), F.col("path"))).collect()
    assert {r["doc_id"]: (r["leaf"], r["subroot"], r["root"], [tuple(s) for s in r["path"]], r["found"]) for r in got} == want
    assert len(got) == len(rows) and {r["back"] for r in got} == {root}


@pytest.mark.parametrize("count", [0, 1, 8, 9, 65])
def test_manifest_of_one_language(spark, count):
    docs = spark.createDataFrame([(None if i == 3 else i, "x", "en", None, None, None, None, None) for i in range(count)], SCHEMA)
    got = manifest.manifest(docs).withColumn("back", manifest.fold(F.col("leaf"), F.col("path"))).collect()
    assert len(got) == count and all(r["back"] == r["root"] == r["subroot"] for r in got)


def counted(rows: list[tuple]) -> dict[str, Counter]:
    found = {}
    for r in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), r[1] or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            c = found.setdefault("und" if r[2] is None else r[2], Counter())
            c[()] += len(words)
            c.update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    return found


@pytest.mark.parametrize("range_bytes", [1 << 24, 20_000])
def test_phrase_counts(docs, rows, range_bytes):
    want = {(lang, " ".join(p), n) for lang, c in counted(rows).items() for p, n in c.items() if n >= 7 or (not p and n)}
    got = phrases.phrase_counts(docs, 7, range_bytes).collect()
    assert {(r["lang"], r["phrase"], r["n"]) for r in got} == want and len(got) == len(want)


def test_collocations(docs, rows):
    want = set()
    for lang, c in counted(rows).items():
        kept = {p: a for p, a in c.items() if len(p) > 1 and a >= 7}
        inside = {}
        for p, a in kept.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    inside[p[i : i + k]] = max(a, inside.get(p[i : i + k], 0))
        for p, a in kept.items():
            score, _, l, r = min((1000 * a * c[()] // (c[p[:k]] * c[p[k:]]), k, c[p[:k]], c[p[k:]]) for k in range(1, len(p)))
            if inside.get(p, 0) < a:
                want.add((lang, " ".join(p), len(p), a, l, r, c[()], score))
    got = [tuple(r) for r in phrases.collocations(docs, 7).collect()]
    assert set(got) == want and len(got) == len(want)
    assert phrases.collocations(docs.where("false"), 7).count() == 0


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), seed=42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("limit", [1000, 2])
def test_fingerprint_groups(docs, rows, limit):
    prints = {r[0]: plain_fingerprint(r[1]) for r in rows}
    group = {d: d for d in prints}
    for _ in range(20):
        for a, x in prints.items():
            for b, y in prints.items():
                if (x ^ y).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    got = fingerprints.fingerprint_groups(docs, limit).collect()
    assert {r["doc_id"]: (r["print"] % 2**64, r["component_id"]) for r in got} == {d: (prints[d], group[d]) for d in prints}
    assert len(got) == len(rows) and len(set(group.values())) < len({*prints.values()})


def test_posting_lists_part_no_close_fingerprints():
    """Made-up fingerprints, many around one value, in lists of every length."""
    rng = random.Random(8)
    near = {sum(1 << b for b in rng.sample(range(24), rng.randint(0, 4))) for _ in range(300)}
    prints = np.array(sorted(near | {rng.getrandbits(64) for _ in range(50)}), np.uint64)
    want = {(i, j) for i in range(len(prints)) for j in range(i) if int(prints[i] ^ prints[j]).bit_count() <= 3}
    key = np.zeros(len(prints), np.int64)
    for limit in (10_000, 5):
        if limit == 5:
            prints, want = prints[prints < 1 << 24], {p for p in want if max(prints[p[0]], prints[p[1]]) < 1 << 24}
            key = key[: len(prints)]
        left, right = fingerprints.close_pairs(key, prints, limit)
        assert {(max(p), min(p)) for p in zip(left.tolist(), right.tolist())} == want
    assert fingerprints.fingerprint(None) == fingerprints.fingerprint(b" \n") == 0
