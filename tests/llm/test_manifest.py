"""Merkle manifests against a plain recursive version, on small tables made up for the test."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tessera.llm import manifest

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string, node string, path string"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def tree(nodes: list[str], fanout: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and the hashes before and after each leaf's ancestors."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    runs = [nodes[a:a + fanout] for a in range(0, len(nodes), fanout)]
    root, above = tree([sha(*run) for run in runs], fanout)
    return root, [[("".join(run[:i]), "".join(run[i + 1:])), *above[k]] for k, run in enumerate(runs) for i in range(len(run))]


def expected(rows: list[tuple], fanout: int) -> list[tuple]:
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    grown = []
    for source in sources:
        mine = sorted((r for r in rows if r[1] == source), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        grown.append((mine, *tree([leaf(r) for r in mine], fanout)))
    root, above = tree([subroot for _, subroot, _ in grown], fanout)
    return [(r[0], leaf(r), subroot, root, sha(*[b + a for b, a in [*path, *top]]))
            for (mine, subroot, paths), top in zip(grown, above, strict=True) for r, path in zip(mine, paths, strict=True)]


def order(rows: list[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda r: tuple("" if v is None else str(v) for v in r))


@pytest.mark.parametrize(("n", "fanout"), [(1, 3), (3, 3), (4, 3), (900, 3), (130, 2)])
def test_hashes_and_proofs(spark, n, fanout):
    rows = [(i, None if i % 50 == 7 else "hot" if i % 3 else f"é{i % 11}", "en" if i % 2 else None, i, None if i % 5 == 0 else f"a\nb{i}")
            for i in range(n)]
    if n > 100:
        rows += [rows[0], rows[8], (None, "hot", None, None, ""), (None, "", None, None, "long " * 30_000)]
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).repartition(7)
    leaves = docs.select("doc_id", "source", manifest.leaf_digest(*map(F.col, manifest.FIELDS)).alias("leaf"))
    got = manifest.prove(spark, leaves, ["doc_id"], fanout).select(
        "doc_id", "leaf", "subroot", "root", manifest.proof_digest(F.col("path")).alias("proof"),
        manifest.fold(F.col("leaf"), F.col("path")).alias("folded")).collect()
    assert order([tuple(r)[:5] for r in got]) == order(expected(rows, fanout))
    assert all(r.folded == r.root for r in got)


def test_changed_texts_are_found(spark):
    rows = [(i, "s", None, 3, "a\nb" if i % 3 else None if i % 2 else "ab", "x", "y") for i in range(60)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = manifest.audit(spark, docs, F.replace("text", F.lit("\n"), F.lit("")), F.col("doc_id") < 30).collect()
    assert {r.doc_id for r in got if not r.verified} == {i for i in range(30) if i % 3}
    assert all((r.folded_root == r.root) == r.verified for r in got)
    assert manifest.audit(spark, docs.limit(0), F.col("text"), F.lit(True)).count() == 0
