"""Vector search against all products, and transcripts against their known turns."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from tessera.llm import transcripts, vectors


def test_search_matches_all_products(spark):
    rng = np.random.default_rng(1)
    rows = [(i, (rng.normal(size=8) * rng.uniform(0.1, 3)).tolist()) for i in range(400)]
    rows += [(400 + i, rows[3][1]) for i in range(40)]
    odd = [(900, None), (950, [1.0, None]), (1000, [float("nan")] * 8), (None, rows[0][1])]
    table = spark.createDataFrame([*rows, *odd], "vec_id bigint, embedding array<double>")
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in vectors.search(spark, table, F.col("vec_id") % 50 == 0).collect()}
    whole = np.floor(256 * np.array([r[1] for r in rows])).astype(int)
    want = {}
    for q in range(0, 440, 50):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(440), -scores)) if i != q][:5]
        want |= {(q, n + 1): (int(i), int(scores[i])) for n, i in enumerate(best)}
    assert got == want
    assert vectors.search(spark, table.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_search_keeps_long_vectors(spark):
    rng = np.random.default_rng(2)
    rows = [(i, (rng.normal(size=20) * 10.0 ** rng.integers(-1, 9)).tolist()) for i in range(300)]
    rows += [(300 + i, [x + i / 256 for x in rows[50][1]]) for i in range(20)]
    rows += [(1000, [1e30] * 20), (1001, [-1e30] * 20), (1002, [1.7e308] + [0.0] * 19)]
    table = spark.createDataFrame([*rows, (1050, [float("inf")] * 20)], "vec_id bigint, embedding array<double>")
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in vectors.search(spark, table, F.col("vec_id") % 50 == 0).collect()}
    whole = {i: [math.floor(256 * x) if abs(x) < 1e100 else 10**150 for x in v] for i, v in rows}
    want = {}
    for q in (i for i in whole if i % 50 == 0):
        scores = [(-max(min(sum(a * b for a, b in zip(whole[q], v, strict=True)), 2**63 - 1), -2**63), i) for i, v in whole.items() if i != q]
        want |= {(q, n): (i, -s) for n, (s, i) in enumerate(sorted(scores)[:5], 1)}
    assert got == want


def test_transcript_turns_across_blocks(spark):
    # Made-up chats; one is long enough to be cut into blocks.
    names = {"user": "Human", "assistant": "AI"}
    turns = [(c, i, ("user", "assistant")[i % 2], f"line {i}\nmore") for c, n in ((1, 6), (2, 3), (3, 200)) for i in range(n)]
    rows = [(c, i, f"{names[r]}: {t}", r) for c, i, r, t in turns]
    parts = spark.createDataFrame(rows, "conv_id bigint, part bigint, text string, role string")
    model = transcripts.learn(parts)
    got = transcripts.parse(spark, parts.drop("role"), model).orderBy("conv_id", "turn", "piece").collect()
    assert [(r.conv_id, r.turn, r.role, r.text) for r in got] == turns
    assert got[0].rendered == "<|user|>\nline 0\nmore<|end|>"
    empty = spark.createDataFrame([(None, None, None), (4, 1, "")], "conv_id bigint, part bigint, text string")
    assert transcripts.parse(spark, empty, model).count() == 2
