"""The corpus pipeline from documents to packed sequences, and on tables with nothing to learn from."""

from __future__ import annotations

import numpy as np

import corpus_pipeline
from tessera.llm import secret_scan


def test_pipeline_packs_what_its_stages_keep(spark, small_dir):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()}
    pieces = corpus_pipeline.run(spark, small_dir).collect()
    kept = {p.doc_id for p in pieces}
    assert kept <= set(docs) and len(kept) > len(docs) / 2
    texts = [docs[d] for d in kept if docs[d]]
    assert len(texts) == len(set(texts))
    sequences = {}
    for p in sorted(pieces, key=lambda p: p.offset):
        assert p.offset == sequences.get(p.sequence_id, 0) and len(np.frombuffer(p.ids, "<u4")) == p.length
        sequences[p.sequence_id] = p.offset + p.length
    assert max(sequences.values()) <= 2048 and sum(n < 2048 for n in sequences.values()) <= 1


def test_secrets_in_a_corpus_too_small_to_learn_from(spark):
    # A made-up credential; the table also uses names that the scan uses itself.
    text = 'token = "3f2a9c81be7745d01c3f2a9c81be7745d01cab12"'
    table = spark.createDataFrame([(1, text, "a", "b"), (2, None, None, None)], "doc_id bigint, text string, scan_row string, number string")
    forest = secret_scan.train(secret_scan.sample_findings(table))
    got = {r.doc_id: tuple(r)[1:] for r in secret_scan.redact(spark, table, forest).collect()}
    assert got == {1: ('token = "[SECRET]"', "a", "b"), 2: (None, None, None)}
    assert secret_scan.redact(spark, table.limit(0), secret_scan.train(secret_scan.sample_findings(table.limit(0)))).count() == 0
