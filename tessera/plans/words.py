"""Word counting over text lines: tokens, counts, totals, top words and distinct estimates.

Tokens are maximal runs of non-whitespace (Python's ``str.split`` set), split inside the
JVM.  Counting is a hash aggregate combined map-side before the shuffle, so a word holding a
third of all tokens is pre-summed in every task rather than gathered into one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import WHITESPACE_RUN_RE2, token_array
from tessera.sources.tables import read_table

DISTINCT_ERROR = 0.01  # relative standard deviation of the HyperLogLog++ estimate


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "text_lines", ["line_id", "text"])


def lines_from_text(spark: SparkSession, path: str) -> DataFrame:
    """Text files as ``line_id, text`` rows, the input every word job takes."""
    from tessera.sources.files import read_text_with_source

    return read_text_with_source(spark, path).select("line_id", "text")


def tokenize(lines: DataFrame) -> DataFrame:
    """One row per token: line id, 1-based position in its line, token."""
    return lines.select("line_id", F.posexplode(token_array(F.col("text"))).alias("pos", "token")) \
        .select("line_id", (F.col("pos") + 1).alias("position"), "token")


def tokens(lines: DataFrame) -> DataFrame:
    """One row per token occurrence, column ``word``."""
    return lines.select(F.explode(token_array(F.col("text"))).alias("word"))


def count_words(lines: DataFrame) -> DataFrame:
    """Occurrences of each distinct token, in no particular order."""
    return tokens(lines).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_counts(lines: DataFrame) -> DataFrame:
    """Occurrences of each distinct token, most frequent first, then by code point."""
    return count_words(lines).orderBy(F.col("count").desc(), F.col("word").asc())


def word_totals(lines: DataFrame) -> DataFrame:
    """Distinct tokens and total occurrences; both 0 when there are no tokens."""
    per_word = tokens(lines).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return per_word.agg(F.count(F.lit(1)).alias("unique_words"),
                        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_words"))


def top_words(lines: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent tokens; the sort and limit fuse into a per-partition top-k."""
    return word_counts(lines).limit(k)


def distinct_words_estimate(lines: DataFrame, rsd: float = DISTINCT_ERROR) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct tokens, merged across partitions."""
    return tokens(lines).agg(F.approx_count_distinct("word", rsd).cast("double").alias("estimate"))


def save_counts(counts: DataFrame, path: str) -> None:
    """Write ``word<TAB>count`` lines to ``path``, replacing earlier output there."""
    counts.select(F.concat_ws("\t", "word", F.col("count").cast("string")).alias("value")) \
        .write.mode("overwrite").text(path)


def run_word_count_job(spark: SparkSession, lines: DataFrame, output_path: str) -> DataFrame:
    """The whole job: count every token, save the counts as text, report the totals.

    The counts are computed once and saved unsorted (sorting the whole vocabulary before a
    write would cost a range shuffle for nothing); the returned DataFrame reads the saved
    text back and orders it, so nothing is counted twice.
    """
    save_counts(count_words(lines), output_path)
    saved = read_saved_counts(spark, output_path)
    saved_totals(saved).show()
    return saved.orderBy(F.col("count").desc(), F.col("word").asc())


def read_saved_counts(spark: SparkSession, path: str) -> DataFrame:
    """Counts written by ``save_counts``; words never hold a tab, so the last tab splits."""
    text = spark.read.text(path)
    cut = F.length("value") - F.locate("\t", F.reverse("value"))
    return text.select(F.substring("value", F.lit(1), cut).alias("word"),
                       F.substring_index("value", "\t", -1).cast("bigint").alias("count"))


def saved_totals(saved: DataFrame) -> DataFrame:
    return saved.agg(F.count(F.lit(1)).alias("unique_words"),
                     F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("total_words"))


# ---- jobs over a folder of input tables -------------------------------------------------


def run_tokenize(spark, folder):
    return tokenize(read_lines(spark, folder))


def run_word_counts(spark, folder):
    return word_counts(read_lines(spark, folder))


def run_word_totals(spark, folder):
    return word_totals(read_lines(spark, folder))


def run_top_words(spark, folder):
    return top_words(read_lines(spark, folder))


def run_distinct_words_estimate(spark, folder):
    return distinct_words_estimate(read_lines(spark, folder))


# ---- reference SQL (DuckDB) ---------------------------------------------------------------

TOKENS_SQL = f"""
SELECT line_id, CAST(pos AS INTEGER) AS position, token FROM (
  SELECT line_id, generate_subscripts(toks, 1) AS pos, unnest(toks) AS token
  FROM (SELECT line_id, list_filter(regexp_split_to_array(text, '{WHITESPACE_RUN_RE2}'), lambda x: x <> '') AS toks
        FROM text_lines))
"""

WORD_COUNTS_SQL = f"""
SELECT token AS word, count(*) AS count FROM ({TOKENS_SQL}) GROUP BY token
"""

WORD_TOTALS_SQL = f"""
SELECT count(*) AS unique_words, CAST(coalesce(sum(count), 0) AS BIGINT) AS total_words
FROM ({WORD_COUNTS_SQL})
"""

TOP_WORDS_SQL = f"""
SELECT word, count FROM ({WORD_COUNTS_SQL}) ORDER BY count DESC, word ASC LIMIT 10
"""


def run_word_count(spark: SparkSession, folder: str, output_path: str | None = None) -> DataFrame:
    """Word-count job over ``folder``; counts go to ``output_path`` (a fresh folder by default)."""
    from tessera.session import run_folder

    return run_word_count_job(spark, read_lines(spark, folder), output_path or run_folder(spark, "word-counts"))
