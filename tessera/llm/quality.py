"""Quality rules whose cutoffs come with a guarantee on wrongly rejected good documents.

Every document gets a few shares (symbols, punctuation, capitals, repeated lines, repeated word
triples).  Per stratum (by default the language) half of the labelled documents propose a cutoff
for each share; the other half, not looked at until then, tests the rules together.  Rules count
only as far as an exact binomial bound shows that at most ``max_false_rejection`` of the good
documents fall to them.  The error budget is split over the strata (Bonferroni); within a
stratum the candidates are tested from lenient to strict, stopping at the first that fails, which
needs no further correction.  A stratum with too few labels to prove anything keeps everything.

Null and empty texts have no words and fail the word minimum.  Null strata form a stratum of
their own.  Labels whose quality is null are ignored; repeated rows count as often as they occur.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.arrowtext import as_text, per_row, pieces, slices, utf8, words
from tessera.llm.storage import free_name, stored
from tessera.sources.tables import read_table

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_marks", "n_capitals"]
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "marks": ("n_marks", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "dup_lines": ("n_dup_lines", "n_lines"),
    "repeats": ("n_repeat_words", "n_words"),
}
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: Steps between 0 and 1 at which a share can be cut.
STEPS = 200
#: Candidate strictness levels, lenient first: the proposed cutoffs times these.
LEVELS = (4.0, 2.0, 1.5, 1.25, 1.0)


def _table(chars: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[np.frombuffer(chars.encode(), np.uint8)] = True
    return table


SYMBOLS = _table("#*$%&|<>")
SPACES = _table(" \t\n\v\f\r")
CAPITALS = _table("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
MARKS = _table("!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")


def _again(rows: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each entry: does its key occur earlier in its row; does it occur there more than once."""
    order = np.lexsort((keys, rows))
    r, k = rows[order], keys[order]
    same = np.zeros(len(order) + 1, bool)
    same[1:-1] = (r[1:] == r[:-1]) & (k[1:] == k[:-1])
    earlier, repeated = np.empty(len(order), bool), np.empty(len(order), bool)
    earlier[order] = same[:-1]
    repeated[order] = same[:-1] | same[1:]
    return earlier, repeated


def count_texts(texts: pa.Array) -> dict[str, np.ndarray]:
    """The counts of ``COUNTS`` for each text."""
    n = len(texts)
    content, starts = utf8(texts)
    in_word = ~SPACES[content]
    out = {
        "word_chars": per_row(in_word & ((content & 0xC0) != 0x80), starts),
        "n_symbols": per_row(SYMBOLS[content], starts),
        "n_marks": per_row(MARKS[content], starts),
        "n_capitals": per_row(CAPITALS[content], starts),
    }
    rows, codes, distinct = words(texts)
    out["n_words"] = np.bincount(rows, minlength=n)
    covered = np.zeros(len(rows), bool)
    if len(rows) > 2:
        whole = np.flatnonzero(rows[2:] == rows[:-2])
        size = np.int64(len(distinct))
        pair = np.unique(codes[:-1].astype(np.int64) * size + codes[1:], return_inverse=True)[1]
        _, repeated = _again(rows[whole], pair[whole] * size + codes[whole + 2])
        for step in range(3):
            covered[whole[repeated] + step] = True
    out["n_repeat_words"] = np.bincount(rows[covered], minlength=n)
    rows, codes, distinct = pieces(texts, lambda t: pc.split_pattern(t, "\n"))
    worded = pc.match_substring_regex(distinct, r"[^\x20\x09-\x0D]").to_numpy(zero_copy_only=False)[codes]
    rows, codes = rows[worded], codes[worded]
    out["n_lines"] = np.bincount(rows, minlength=n)
    earlier, _ = _again(rows, codes)
    out["n_dup_lines"] = np.bincount(rows[earlier], minlength=n)
    return out


def _measure(column: pa.Array) -> pa.Array:
    parts = [count_texts(part) for part in slices(as_text(column))]
    return pa.StructArray.from_arrays(
        [pa.array(np.concatenate([p[c] for p in parts] or [np.zeros(0)]).astype(np.int64)) for c in COUNTS], COUNTS)


def text_counts(text: Column | str) -> Column:
    """A struct with the counts of ``COUNTS`` for each text."""
    kind = "struct<" + ",".join(f"{c}:bigint" for c in COUNTS) + ">"
    return F.arrow_udf(_measure, kind)(text)


def binomial_at_most(k: int, n: int, p: float) -> float:
    """Exact probability of at most ``k`` hits in ``n`` draws of chance ``p``."""
    if k >= n:
        return 1.0
    i = np.arange(k + 1, dtype=float)
    steps = np.log((n - i[:-1]) / (i[:-1] + 1)) + math.log(p / (1 - p))
    logs = n * math.log1p(-p) + np.concatenate([[0.0], np.cumsum(steps)])
    return float(min(1.0, np.exp(logs).sum()))


@dataclass(frozen=True)
class Cutoffs:
    """Per stratum (None for null) the largest share each rule lets pass; no entry: no rule applies."""

    by_stratum: dict[str | None, dict[str, float]]


def _share(counts: str, rule: str) -> Column:
    part, whole = RULES[rule]
    return F.col(f"{counts}.{part}") / F.greatest(F.col(f"{counts}.{whole}"), F.lit(1))


def _propose(good: np.ndarray, bad: np.ndarray) -> float | None:
    """The share that best parts bad documents from good ones, from counts by step; None if none does."""
    if not bad.sum():
        return None
    over = lambda h: np.concatenate([np.cumsum(h[::-1])[::-1][1:], [0]])
    gain = over(bad) / bad.sum() - 20 * over(good) / max(good.sum(), 1)
    best = np.flatnonzero(gain == gain.max())
    return None if gain.max() <= 0 else float((best[0] + best[-1] + 1) / 2 / STEPS + 0.5 / STEPS)


def fit_cutoffs(measured: DataFrame, labels: DataFrame, counts: str = "counts", stratum: str = "lang",
                max_false_rejection: float = 0.05, error: float = 0.05) -> Cutoffs:
    """Learn cutoffs from ``labels`` (doc_id, quality 0 or 1) for documents measured before.

    With probability 1 - ``error`` no stratum loses more than ``max_false_rejection`` of its good
    documents to the rules.  Only counts by step and stratum reach this process.
    """
    known = labels.where("quality is not null and doc_id is not null").select("doc_id", "quality")
    rows = (measured.where(F.col(f"{counts}.n_words") >= MIN_WORDS).join(known, "doc_id")
            .select(F.col(stratum).alias("stratum"), "quality", (F.abs(F.hash("doc_id").cast("long")) % 2).alias("half"),
                    *[_share(counts, r).alias(r) for r in RULES]))
    steps = F.explode(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.least(F.floor(F.col(r) * STEPS), F.lit(STEPS)).cast("int").alias("step"))
        for r in RULES]))
    histogram: dict = {}
    for s, rule, step, quality, n in (
            rows.where("half = 0").select("stratum", "quality", steps.alias("at"))
            .groupBy("stratum", "at.rule", "at.step", "quality").count().collect()):
        histogram.setdefault(s, {}).setdefault(rule, np.zeros((2, STEPS + 1)))[int(quality > 0), step] += n
    proposed = {s: {r: cut for r, h in rules.items() if (cut := _propose(h[1], h[0])) is not None}
                for s, rules in histogram.items()}
    proposed = {s: cuts for s, cuts in proposed.items() if cuts}
    if not proposed:
        return Cutoffs({})
    severity = F.lit(None).cast("double")
    for s, cuts in proposed.items():
        worst = F.greatest(*[F.col(r) / F.lit(c) for r, c in cuts.items()], F.lit(0.0))
        severity = F.when(F.col("stratum").eqNullSafe(F.lit(s)), worst).otherwise(severity)
    tested = (rows.where("half = 1 and quality > 0").withColumn("severity", severity).groupBy("stratum")
              .agg(F.count("severity").alias("n"), *[F.count_if(F.col("severity") > v).alias(f"over_{i}")
                                                     for i, v in enumerate(LEVELS)])).collect()
    kept = {}
    for row in tested:
        for i, level in enumerate(LEVELS):
            if row.n == 0 or binomial_at_most(row[f"over_{i}"], row.n, max_false_rejection) > error / len(proposed):
                break
            kept[row.stratum] = {r: c * level for r, c in proposed[row.stratum].items()}
    return Cutoffs(kept)


def base_failed(counts: str) -> Column:
    """Too short, or more than half of the words in repeated triples."""
    c = F.col(counts)
    return (c["n_words"] < MIN_WORDS) | (100 * c["n_repeat_words"] > MAX_REPEAT_PERCENT * c["n_words"])


def passes(cutoffs: Cutoffs, counts: str, stratum: str) -> Column:
    """True for documents that no proven rule of their stratum rejects."""
    verdict = F.lit(True)
    for s, cuts in cutoffs.by_stratum.items():
        fine = F.greatest(*[_share(counts, r) / F.lit(c) for r, c in cuts.items()], F.lit(0.0)) <= 1
        verdict = F.when(F.col(stratum).eqNullSafe(F.lit(s)), fine).otherwise(verdict)
    return verdict


def assess(spark: SparkSession, docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """One row per document: doc_id, its counts, ``base_failed`` and ``kept``."""
    measured = stored(spark, docs.select("doc_id", stratum, text_counts("text").alias("counts")), "quality-counts")
    cutoffs = fit_cutoffs(measured, labels, stratum=stratum)
    return measured.select("doc_id", "counts.*", base_failed("counts").alias("base_failed"),
                           (~base_failed("counts") & passes(cutoffs, "counts", stratum)).alias("kept"))


def keep_good(spark: SparkSession, docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """The documents that pass, with all their columns."""
    measured = stored(spark, docs.select("doc_id", stratum, text_counts("text").alias("counts")), "quality-counts")
    cutoffs = fit_cutoffs(measured, labels, stratum=stratum)
    counts = free_name(docs, "counts")
    return (docs.withColumn(counts, text_counts("text"))
            .where(~base_failed(counts) & passes(cutoffs, counts, stratum)).drop(counts))


def run_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document of ``documents`` with rules proven on ``labels``."""
    return assess(spark, read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
