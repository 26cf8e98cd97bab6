"""Tokenizing and word counting against Python's str.split and reference SQL."""

from __future__ import annotations

import tempfile

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.plans import words
from tests.compare import assert_same, duck

CASES = [
    (words.run_tokenize, words.TOKENS_SQL),
    (words.run_word_counts, words.WORD_COUNTS_SQL),
    (words.run_word_totals, words.WORD_TOTALS_SQL),
]


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert_same(job(spark, path), path, sql)


def test_top_words_order(spark, mid_dir):
    got = [tuple(r) for r in words.run_top_words(spark, mid_dir).collect()]
    assert got == [tuple(r) for r in duck(mid_dir).execute(words.TOP_WORDS_SQL).fetchall()]


def test_distinct_estimate_within_five_percent(spark, mid_dir):
    exact = words.run_word_totals(spark, mid_dir).first().unique_words
    estimate = words.run_distinct_words_estimate(spark, mid_dir).first().estimate
    assert abs(estimate - exact) <= 0.05 * exact


ALPHABET = st.sampled_from(list("abéL") + ["\t", " ", " ", "\u001c", "​", "　",
                                                  " ", "\u0085", "\n", ",", "'"])


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(ALPHABET, max_size=12), min_size=1, max_size=6))
def test_tokens_equal_python_split(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "line_id bigint, text string")
    got = sorted((r.line_id, r.position, r.token) for r in words.tokenize(df).collect())
    want = sorted((i, p + 1, tok) for i, t in enumerate(texts) for p, tok in enumerate(t.split()))
    assert got == want


def test_empty_input_totals_are_zero(spark):
    df = spark.createDataFrame([(1, ""), (2, "   ")], "line_id bigint, text string")
    assert tuple(words.word_totals(df).first()) == (0, 0)


def test_saved_counts_round_trip_and_replace(spark, small_dir):
    out = tempfile.mkdtemp(prefix="tessera-words-") + "/counts"
    lines = words.read_lines(spark, small_dir)
    first = [tuple(r) for r in words.run_word_count_job(spark, lines, out).collect()]
    second = [tuple(r) for r in words.run_word_count_job(spark, lines, out).collect()]
    assert first == [tuple(r) for r in words.word_counts(lines).collect()]
    assert second == first
    text = spark.read.text(out).first().value
    assert text.count("\t") == 1


def test_word_count_from_text_files(spark):
    # Made-up text files.
    folder = tempfile.mkdtemp(prefix="tessera-text-")
    with open(f"{folder}/a.txt", "w", encoding="utf-8") as out:
        out.write("Spark est rapide\nle Spark  et le\n\n")
    with open(f"{folder}/b.txt", "w", encoding="utf-8") as out:
        out.write("Le traitement\u00a0distribué\n")
    counts = {r.word: r["count"] for r in words.word_counts(words.lines_from_text(spark, folder)).collect()}
    assert counts == {"Spark": 2, "est": 1, "rapide": 1, "le": 2, "et": 1, "Le": 1, "traitement": 1, "distribué": 1}
