"""Importance resampling against a plain-Python version, on small texts made up for the test."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import pytest

from tessera.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
TEXTS = [None, "", " .,;\x00 ", "Élan! élan ÉLAN", "one_two-three", "a b a b a b", "x" * 50_000, "common words " * 30,
         *[" ".join(f"w{(i * j) % 17}" for j in range(15 + i)) for i in range(40)]]


def ngrams(text: str | None, longest: int) -> list[str]:
    words = WORD.findall((text or "").translate(LOWER))
    return [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def expected(rows: list[tuple], target: list[str], longest: int, buckets: int) -> list[tuple]:
    found = [[crc32(g.encode()) % buckets for g in ngrams(text, longest)] for _, text in rows]
    s, t = Counter(b for f in found for b in f), Counter(crc32(g.encode()) % buckets for x in target for g in ngrams(x, longest))
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
            for b in range(buckets)]
    out = []
    for (doc, text), f in zip(rows, found, strict=True):
        h = int(hashlib.sha256(f"2024:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in f) // len(f) if f else 0
        out.append((doc, len(ngrams(text, 1)), len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    return out


@pytest.mark.parametrize(("longest", "buckets"), [(1, 10_000), (3, 100), (2, 100_000)])
def test_scores_and_ranks(spark, longest, buckets):
    rows = [*enumerate(TEXTS), (None, "no id here " * 10), (20, TEXTS[20]), (20, TEXTS[20])]
    target = ["w1 w2 w3 w4", "one two", None]
    docs = spark.createDataFrame([(d, t, "b", 1) for d, t in rows], "doc_id bigint, text string, bucket string, n_words int")
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    scored = resampling.score(spark, docs, wanted, longest, buckets)
    got = [(r.doc_id, r.n_words, r.n_features, r.weight, r.score, r["rank"])
           for r in resampling.rank(spark, scored, percent=30).collect()]
    want = expected(rows, target, longest, buckets)
    assert Counter(g[:5] for g in got) == Counter(want)
    fit = sorted((r for r in want if r[1] >= 20), key=lambda r: (-r[4], r[0] if r[0] is not None else -1))
    drawn = sorted((g for g in got if g[5]), key=lambda g: g[5])
    assert [g[5] for g in drawn] == list(range(1, len(fit) * 30 // 100 + 1))
    assert [g[:5] for g in drawn] == fit[:len(drawn)]


def test_resample_keeps_whole_rows(spark):
    docs = spark.createDataFrame([(i, f"{'match me ' if i % 2 else 'other text '}" * 12, i) for i in range(200)],
                                 "doc_id bigint, text string, row_key bigint")
    target = spark.createDataFrame([("match me " * 400,)], "text string")
    drawn = resampling.resample(spark, docs, target).collect()
    assert len(drawn) == 20 and all(r.row_key == r.doc_id for r in drawn)
    assert sum(r.doc_id % 2 for r in drawn) >= 18
    assert resampling.resample(spark, docs.limit(0), target).count() == 0
    assert resampling.resample(spark, docs, target.limit(0)).count() == 20
