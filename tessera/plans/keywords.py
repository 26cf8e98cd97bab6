"""Keywords of text files, the words that set a file apart from the rest of the corpus, and search by words.

Counts per file and word are written once and feed both the files' own frequencies and the number of
files that hold a word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import token_array
from tessera.session import run_folder
from tessera.sources.tables import read_table, write_table

TOP_KEYWORDS = 10
TOP_MATCHES = 10
SEARCHES = ("traitement de données", "pour la", "avec un")
#: From the first to the last letter, combining mark or number of a token.
CORE = r"(?s)[\p{L}\p{M}\p{N}](?:.*[\p{L}\p{M}\p{N}])?"


def word_of(token: Column) -> Column:
    """The token in lower case without punctuation at its ends; empty if nothing is left."""
    return F.lower(F.regexp_extract(token, CORE, 0))


def words_per_doc(lines: DataFrame) -> DataFrame:
    """``doc``, ``word`` and ``occurrences`` from lines of text (doc, text)."""
    words = lines.select("doc", F.explode(token_array(F.col("text"))).alias("token")).select("doc", word_of(F.col("token")).alias("word"))
    return words.where("word <> ''").groupBy("doc", "word").agg(F.count("*").alias("occurrences"))


def keywords(counts: DataFrame, k: int = TOP_KEYWORDS) -> DataFrame:
    """The ``k`` highest-scoring words of each doc: occurrences times ln(docs / docs with the word)."""
    docs = counts.agg(F.count_distinct("doc")).first()[0]
    spread = counts.groupBy("word").agg(F.count("*").alias("n"))
    rarity = spread.select("word", F.log(docs / F.col("n")).alias("rarity"))
    scored = counts.join(rarity, "word").withColumn("score", F.round(F.col("occurrences") * F.col("rarity"), 6))
    order = Window.partitionBy("doc").orderBy(F.desc("score"), "word")
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("doc", "rank", "word", "occurrences", "score"))


def matches(counts: DataFrame, searches: tuple[str, ...] = SEARCHES, k: int = TOP_MATCHES) -> DataFrame:
    """The ``k`` docs that best match each search, by BM25 over the search's distinct words.

    A word counts for more the fewer docs hold it, and the more often it stands in a short doc.  Docs without any
    of the words don't match; equal scores go to the smaller doc name.
    """
    spark = counts.sparkSession
    texts = spark.range(1).select(F.explode(F.array(*map(F.lit, searches))).alias("search"))
    wanted = (texts.select("search", F.explode(token_array(F.col("search"))).alias("token"))
              .select("search", word_of(F.col("token")).alias("word")).where("word <> ''").distinct())
    lengths = counts.groupBy("doc").agg(F.sum("occurrences").alias("length"))
    docs, mean = lengths.agg(F.count("*"), F.avg("length")).first()
    hits = counts.join(wanted, "word")
    holding = hits.groupBy("word").agg(F.count_distinct("doc").alias("n"))
    f, n = F.col("occurrences"), F.col("n")
    weight = F.log(1 + (docs - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * F.col("length") / F.lit(mean))
    scored = (hits.join(holding, "word").join(lengths, "doc").groupBy("search", "doc")
              .agg(F.round(F.sum(weight), 6).alias("score")))
    order = Window.partitionBy("search").orderBy(F.desc("score"), "doc")
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("search", "rank", "doc", "score"))


def search_job(lines: DataFrame, output_folder: str, searches: tuple[str, ...] = SEARCHES, k: int = TOP_MATCHES) -> DataFrame:
    """Write the word index (doc, word, occurrences) of the lines to ``output_folder`` and answer the searches from it."""
    return matches(write_table(words_per_doc(lines), f"{output_folder}/index"), searches, k)


def run_search(spark: SparkSession, folder: str) -> DataFrame:
    return search_job(read_table(spark, folder, "text_lines", ["doc", "text"]), run_folder(spark, "search"))


def run_keywords(spark: SparkSession, folder: str) -> DataFrame:
    counts = words_per_doc(read_table(spark, folder, "text_lines", ["doc", "text"]))
    return keywords(write_table(counts, f"{run_folder(spark, 'keywords')}/counts"))


# ---- reference SQL (DuckDB) ---------------------------------------------------------------

_COUNTS = r"""
WITH tokens AS (
  SELECT doc, unnest(regexp_split_to_array(text, '[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+')) AS token
  FROM text_lines),
words AS (SELECT doc, lower(regexp_extract(token, '(?s)[\p{L}\p{M}\p{N}](?:.*[\p{L}\p{M}\p{N}])?')) AS word FROM tokens),
counts AS (SELECT doc, word, count(*) AS occurrences FROM words WHERE word <> '' GROUP BY ALL)
"""

KEYWORDS_SQL = _COUNTS + """,
spread AS (SELECT word, count(*) AS n FROM counts GROUP BY word),
scored AS (SELECT doc, word, occurrences,
                  round(occurrences * ln((SELECT count(DISTINCT doc) FROM counts) / n), 6) AS score
           FROM counts JOIN spread USING (word)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY doc ORDER BY score DESC, word) AS rank FROM scored)
SELECT doc, CAST(rank AS INTEGER) AS rank, word, occurrences, score FROM ranked WHERE rank <= 10
"""

SEARCH_SQL = _COUNTS + """,
wanted(search, word) AS (VALUES ('traitement de données', 'traitement'), ('traitement de données', 'de'),
  ('traitement de données', 'données'), ('pour la', 'pour'), ('pour la', 'la'), ('avec un', 'avec'), ('avec un', 'un')),
lengths AS (SELECT doc, sum(occurrences) AS l FROM counts GROUP BY doc),
spread AS (SELECT word, count(*) AS n FROM counts GROUP BY word),
total AS (SELECT count(*) AS docs, avg(l) AS mean FROM lengths),
scored AS (SELECT search, doc, round(sum(ln(1 + (docs - n + 0.5) / (n + 0.5)) * 2.2 * occurrences
                                         / (occurrences + 0.3 + 0.9 * l / mean)), 6) AS score
           FROM counts JOIN wanted USING (word) JOIN spread USING (word) JOIN lengths USING (doc), total GROUP BY ALL)
SELECT search, CAST(row_number() OVER (PARTITION BY search ORDER BY score DESC, doc) AS INTEGER) AS rank, doc, score
FROM scored QUALIFY rank <= 10
"""
