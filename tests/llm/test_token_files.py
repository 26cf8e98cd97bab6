"""Token files: codes against their bounds, and whole round trips."""

from __future__ import annotations

import heapq
import os

import numpy as np
import pytest

from tessera.llm import token_files


def huffman_bits(counts: np.ndarray) -> int:
    """Total bits of the best prefix code without a length limit."""
    heap, total = [int(c) for c in counts], 0
    heapq.heapify(heap)
    while len(heap) > 1:
        both = heapq.heappop(heap) + heapq.heappop(heap)
        total += both
        heapq.heappush(heap, both)
    return total


@pytest.mark.parametrize(("n", "limit"), [(1, 18), (2, 1), (5, 3), (8, 3), (300, 18), (300, 9), (5000, 18)])
def test_codes_round_trip(n, limit):
    rng = np.random.default_rng(n)
    counts = rng.zipf(1.5, n).clip(1, 10**6)
    lengths = token_files.code_lengths(counts, limit)
    assert lengths.max() <= limit and (2.0 ** -lengths).sum() <= 1
    if n > 1:
        assert (counts * token_files.code_lengths(counts, 40)).sum() == huffman_bits(counts)
    ids = np.sort(rng.choice(10**5, n, replace=False))
    code = token_files.Code(ids, lengths)
    for size in (1, token_files.STRIDE, token_files.STRIDE + 1, 5000):
        sent = rng.choice(ids, size, p=counts / counts.sum())
        bits, marks = code.encode(sent)
        assert len(marks) == -(-size // token_files.STRIDE)
        assert (code.decode(bits, marks, size) == sent).all()


def test_length_limit_costs_least():
    # 1, 1, 2, 4, 8 would take codes of 4 bits; with 3 the best total is 1*3 + 1*3 + 2*3 + 4*3 + 8*1
    assert sorted(token_files.code_lengths(np.array([1, 1, 2, 4, 8]), 3)) == [1, 3, 3, 3, 3]
    with pytest.raises(ValueError, match="do not fit"):
        token_files.code_lengths(np.ones(9), 3)


def test_files_round_trip(spark, tmp_path, monkeypatch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [None, "", " \n ", "One line.\nAnother one!", "émile ß \x00 x", "long text " * 20_000, *[f"text {i} " * i for i in range(60)]]
    rows = [*enumerate(texts), (7, texts[7]), (7, "same id, other text"), (None, "no id")]
    docs = spark.createDataFrame([(d, t, b"x") for d, t in rows], "doc_id int, text string, bits binary")
    monkeypatch.setattr(token_files, "BLOCK_IDS", 500)
    token_files.write(spark, docs.repartition(5), path, f"{tmp_path}/tokens")
    got = sorted(token_files.read(spark, f"{tmp_path}/tokens").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted((d for d, _ in rows), key=lambda d: -1 if d is None else d)
    tokenizer, at, want = Tokenizer.from_file(path), 0, {}
    for doc, text in rows:
        want.setdefault(doc, []).append([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
    for row in got:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert row.start == at
        want[row.doc_id].remove(ids)
        at += len(ids)
    token_files.write(spark, docs.limit(0), path, f"{tmp_path}/none")
    assert token_files.read(spark, f"{tmp_path}/none").count() == 0
