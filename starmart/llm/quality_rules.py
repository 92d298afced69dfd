"""Quality rules for documents whose cutoffs are certified on labelled rows to
reject few good documents. Everything here is DataFrame expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.shared import documents, stored

SPACE = r"[\x20\x09-\x0D]"
# Cutoffs tried for each rule, from the one that rejects least to the one that
# rejects most: a document breaks a rule if its measure exceeds the cutoff.
GRIDS = {
    "symbols_per_word": [3.0, 2.0, 1.5, 1.0, 0.8, 0.6, 0.5, 0.4, 0.3, 0.2, 0.15, 0.1],
    "duplicate_lines": [0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.1],
    "repeated_words": [0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2, 0.15, 0.1],
    "letters_per_word": [40.0, 30.0, 25.0, 20.0, 17.0, 15.0, 13.0, 12.0, 11.0, 10.0],
}


def pairwise(left: Column, right: Column) -> Column:
    """A hash of each pair of elements at the same place of two arrays."""
    return F.zip_with(left, right, lambda a, b: F.xxhash64(a, b))


def shifted(column: str, by: int) -> Column:
    """An array from element ``by`` on, as long as both it and the full array have elements."""
    return F.slice(column, by + 1, F.greatest(F.size(column) - by, F.lit(0)))


def headless(column: str, by: int) -> Column:
    """The array without its last ``by`` elements."""
    return F.slice(column, 1, F.greatest(F.size(column) - by, F.lit(0)))


COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` without text, with counts of each whole text: n_words,
    word_chars, n_symbols, n_lines, n_dup_lines and n_repeat_words.

    Words are runs without ASCII white space. A line with a word counts as a
    duplicate if an earlier line equals it. Repeated words are those inside
    five-word windows found twice or more, the first included; windows are
    compared by 64-bit hashes. A null or empty text has zeros. Columns of
    those names in ``docs`` are replaced.
    """
    rest = [c for c in docs.columns if c not in ("text", *COUNTS)]
    text = F.coalesce("text", F.lit(""))
    df = docs.select(
        *rest,
        F.filter(F.split(text, SPACE + "+"), lambda w: w != "").alias("_words"),
        F.filter(F.split(text, "\n"), lambda x: F.length(F.translate(x, " \t\x0b\x0c\r", "")) > 0).alias("_lines"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("bigint").alias("n_symbols"))
    df = df.select(
        *rest, "n_symbols",
        F.size("_words").cast("bigint").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("bigint").alias("word_chars"),
        F.size("_lines").cast("bigint").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_w1"))
    # Windows of two, four and five words, each hashed from the ones before.
    df = df.withColumn("_w2", pairwise(headless("_w1", 1), shifted("_w1", 1)))
    df = df.withColumn("_w4", pairwise(headless("_w2", 2), shifted("_w2", 2)))
    df = df.withColumn("_w5", pairwise(headless("_w4", 1), shifted("_w1", 4)))
    # Sorted with their places, equal windows are neighbours.
    placed = F.array_sort(F.transform("_w5", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    df = df.withColumn("_w5", F.when(F.size(F.array_distinct("_w5")) < F.size("_w5"), placed))
    same = F.zip_with(headless("_w5", 1), shifted("_w5", 1),
                      lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(F.array().cast("array<int>")))
    df = df.withColumn("_at", F.array_sort(F.array_distinct(F.flatten(same))))
    # Each window adds the words that the one before it does not cover.
    added = F.zip_with(headless("_at", 1), shifted("_at", 1), lambda a, b: F.least(b - a, F.lit(5)))
    covered = F.aggregate(added, F.lit(5).cast("bigint"), lambda total, n: total + n)
    return df.select(
        *rest, "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines",
        F.when(F.size("_at") > 0, covered).otherwise(0).cast("bigint").alias("n_repeat_words"))


def log_gamma(x: Column) -> Column:
    """ln Gamma(x) for x >= 1, by Stirling's series after a shift of eight."""
    y = x + 8
    shift = sum((F.log(x + k) for k in range(1, 8)), F.log(x))
    return ((y - 0.5) * F.log(y) - y + 0.5 * math.log(2 * math.pi)
            + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - shift)


def chance_of_at_most(k: Column, n: Column, p: float) -> Column:
    """The exact binomial probability of at most k events among n of
    probability p, for k below n * p; 1 otherwise.

    Terms fall from k downwards; summing twenty standard deviations of them
    leaves out less than double precision can hold.
    """
    k, n = k.cast("double"), n.cast("double")
    log_first = (log_gamma(n + 1) - log_gamma(k + 1) - log_gamma(n - k + 1)
                 + k * math.log(p) + (n - k) * math.log1p(-p))
    terms = F.least(k, F.ceil(20 * F.sqrt(n * p * (1 - p))) + 60).cast("int")
    start = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total"))

    def add(acc: Column, j: Column) -> Column:
        term = acc["term"] * (k - j + 1) / (n - k + j) * ((1 - p) / p)
        return F.struct(term.alias("term"), (acc["total"] + term).alias("total"))

    total = F.aggregate(F.when(terms > 0, F.sequence(F.lit(1), terms)).otherwise(F.array().cast("array<int>")),
                        start, add, lambda acc: acc["total"])
    return F.when(k < n * p, F.least(F.exp(log_first) * total, F.lit(1.0))).otherwise(1.0)


def rule_settings() -> list[dict[str, float]]:
    """Cutoffs of all rules together, each setting stricter than the one before.

    The rules take turns through the milder half of their grids; then each in
    order goes on to its end, so that one rule which does not suit a language
    stops the others late."""
    turns = [(k, r) for r, grid in GRIDS.items() for k in range(1, len(grid) // 2)]
    rest = [(k, r) for r, grid in GRIDS.items() for k in range(len(grid) // 2, len(grid))]
    settings = [{r: grid[0] for r, grid in GRIDS.items()}]
    for k, r in sorted(turns, key=lambda t: t[0]) + rest:
        settings.append({**settings[-1], r: GRIDS[r][k]})
    return settings


def certified_cutoffs(labelled: DataFrame, stratum: str = "stratum", max_false_rejection: float = 0.02,
                      error: float = 0.05) -> DataFrame:
    """One row for each stratum where rules are worth applying: the stratum and
    a cutoff for each rule of GRIDS.

    ``labelled`` has the measures of GRIDS, the stratum and good (boolean).
    All rules together may reject ``max_false_rejection`` of a stratum's good
    documents. The settings of ``rule_settings`` are tested in their order by
    the exact binomial bound on false rejections, and testing stops at the
    first that fails; this fixed order and a Bonferroni division over strata
    keep the chance that any certified setting exceeds the limit under
    ``error``. Among the certified ones the setting with the largest surplus of
    the share of bad documents rejected over that of good ones wins, the
    mildest on ties. Strata with too few labels get no cutoff.
    """
    settings = F.array(*(F.struct(*(F.lit(x).alias(r) for r, x in s.items())) for s in rule_settings()))
    tried = labelled.select(stratum, "good", *GRIDS, F.posexplode(settings).alias("step", "cutoffs"))
    out = F.lit(False)
    for r in GRIDS:
        out = out | (F.col(r) > F.col("cutoffs")[r])
    counts = tried.select(stratum, "good", "step", "cutoffs", out.alias("out")).groupBy(stratum, "step", "cutoffs").agg(
        F.count_if("good").alias("n_good"), F.count_if(~F.col("good")).alias("n_bad"),
        F.count_if(F.col("good") & F.col("out")).alias("good_out"), F.count_if(~F.col("good") & F.col("out")).alias("bad_out"))
    tests = labelled.select(stratum).distinct().count()
    p = chance_of_at_most(F.col("good_out"), F.col("n_good"), max_false_rejection)
    order = Window.partitionBy(stratum).orderBy("step")
    gain = F.col("bad_out") / F.greatest("n_bad", F.lit(1)) - F.col("good_out") / F.greatest("n_good", F.lit(1))
    return (counts.withColumn("failed", F.max((p > error / max(tests, 1)).cast("int")).over(order))
            .where("failed = 0").withColumn("gain", gain).where("gain > 0")
            .groupBy(stratum).agg(F.max_by("cutoffs", F.struct("gain", -F.col("step"))).alias("cutoffs")).select(stratum, "cutoffs.*"))


def with_verdicts(measures: DataFrame, labels: DataFrame) -> DataFrame:
    """``measures`` (from ``measured``, with doc_id and lang) plus base_failed
    and kept.

    base_failed: under ten words, or over a fifth of them repeated. kept:
    neither that nor beyond a cutoff certified for the document's language.
    ``labels`` has doc_id and quality (1: good); of repeated labels the
    highest counts, and null ones do not.
    """
    words = F.greatest("n_words", F.lit(1))
    df = measures.select(
        "*", F.coalesce("lang", F.lit("")).alias("stratum"),
        ((F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))).alias("base_failed"),
        (F.col("n_symbols") / words).alias("symbols_per_word"),
        (F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))).alias("duplicate_lines"),
        (F.col("n_repeat_words") / words).alias("repeated_words"),
        (F.col("word_chars") / words).alias("letters_per_word"))
    good = labels.where("quality is not null").groupBy("doc_id").agg((F.max("quality") == 1).alias("good"))
    cutoffs = certified_cutoffs(df.where("not base_failed").join(good, "doc_id"))
    limits = cutoffs.select("stratum", *(F.col(r).alias(f"max_{r}") for r in GRIDS))
    over = [F.coalesce(F.col(r) > F.col(f"max_{r}"), F.lit(False)) for r in GRIDS]
    broken = over[0] | over[1] | over[2] | over[3]
    return df.join(limits, "stratum", "left").select(*measures.columns, "base_failed", (~F.col("base_failed") & ~broken).alias("kept"))


def quality_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of each document and whether it passes the certified rules."""
    measures = stored(measured(documents(spark, tables_dir).select("doc_id", "lang", "text")), "measures")
    verdicts = with_verdicts(measures, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return verdicts.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
