"""Language identification by the nearest of several clustered centroids per language.

A text becomes a normalised TF-IDF vector of hashed letter n-grams (one to three bytes of its
lower-cased UTF-8, everything but letters read as one gap).  Document frequencies come from all
labelled documents.  Each language's vectors, from at most ``SAMPLE`` of its documents, are clustered by cosine into ``CENTROIDS``
groups; a text gets the language of the centroid nearest by cosine.  Texts further from it than
nearly all of that group's own members are marked ``rejected``.

Null texts and texts without a letter are ``und`` with score 0.  Rows without a language are not
learned from; with nothing learned at all, every text is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.arrowtext import as_text, slices, utf8
from tessera.llm.folds import held_out
from tessera.sources.tables import read_table

DIMENSIONS = 4096
CENTROIDS = 4
#: Documents per language that the centroids are clustered from.
SAMPLE = 400
UNKNOWN = "und"

_LETTER = np.arange(256, dtype=np.uint8)
_LETTER[:128] = ord(" ")
_LETTER[ord("a"):ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)


def gram_counts(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text, how often each hashed n-gram occurs in it."""
    for part in slices(texts):
        content, starts = utf8(pc.utf8_lower(part))
        b = _LETTER[content].astype(np.uint32)
        for start, end in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
            x = b[start:end]
            pair = x[:-1] * 257 + x[1:] + 1000
            triple = pair[:-1] * 263 + x[2:] + 100_000
            grams = np.concatenate([x, pair, triple]) * np.uint32(2654435769) >> np.uint32(20)
            yield np.bincount(grams, minlength=DIMENSIONS)


def unit(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    vector = np.log1p(counts) * idf
    return (vector / max(np.linalg.norm(vector), 1e-12)).astype(np.float32)


@dataclass(frozen=True)
class Centroids:
    """Languages and unit centroids, row by row, with the cosine below which a text is rejected."""

    languages: list[str]
    vectors: np.ndarray
    least: np.ndarray
    idf: np.ndarray


def cluster(vectors: np.ndarray, k: int, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means from well-spread starts: centroids, and each one's lowest usual cosine."""
    chosen = [0]
    while len(chosen) < min(k, len(vectors)):
        chosen.append(int(np.argmin((vectors @ vectors[chosen].T).max(axis=1))))
    centres = vectors[chosen]
    for _ in range(rounds):
        near = (vectors @ centres.T).argmax(axis=1)
        sums = np.stack([vectors[near == i].sum(axis=0) if (near == i).any() else c for i, c in enumerate(centres)])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    cosines = vectors @ centres.T
    near = cosines.argmax(axis=1)
    least = np.array([np.quantile(cosines[near == i, i], 0.01) if (near == i).any() else 1.0 for i in range(len(centres))])
    return centres.astype(np.float32), least


def learn(spark: SparkSession, labelled: DataFrame, centroids: int = CENTROIDS, sample: int = SAMPLE) -> Centroids:
    """Centroids from ``text`` and ``lang`` of all rows that have both."""
    rows = labelled.where("text is not null and lang is not null")

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, total = np.zeros(DIMENSIONS, np.int64), 0
        for batch in batches:
            for counts in gram_counts(as_text(batch.column("text"))):
                found += counts > 0
                total += 1
        if total:
            yield pa.RecordBatch.from_pydict({"gram": pa.array([*range(DIMENSIONS), -1], pa.int32()),
                                              "docs": pa.array([*found.tolist(), total], pa.int64())})

    docs = dict(rows.select("text").mapInArrow(frequencies, "gram int, docs long").groupBy("gram").sum("docs").collect())
    total = docs.pop(-1, 0)
    idf = np.array([np.log((1 + total) / (1 + docs.get(i, 0))) + 0.1 for i in range(DIMENSIONS)])
    languages = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    share = F.lit(0.0)
    for language, count in languages.items():
        share = F.when(F.col("lang") == language, F.lit(sample / count)).otherwise(share)
    chance = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003

    def fit(key: tuple, table: pa.Table) -> pa.Table:
        vectors = np.stack([unit(c, idf) for c in gram_counts(as_text(table.column("text")))])
        centres, least = cluster(vectors, centroids)
        return pa.table({"lang": [key[0].as_py()] * len(centres), "least": least.astype(float),
                         "vector": [c.tobytes() for c in centres]})

    found = (rows.where(chance < share).select("lang", "text").groupBy("lang")
             .applyInArrow(fit, "lang string, least double, vector binary").orderBy("lang", "vector").collect())
    return Centroids([r["lang"] for r in found],
                     np.stack([np.frombuffer(r["vector"], np.float32) for r in found]) if found else np.zeros((0, DIMENSIONS)),
                     np.array([r["least"] for r in found]), idf)


def identify(model: Centroids, text: Column | str) -> Column:
    """A struct of ``lang``, ``score`` (cosine to the nearest centroid) and ``rejected``."""
    def predict(column: pa.Array) -> pa.Array:
        texts = as_text(column)
        lettered = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
        langs, scores, rejected = [], [], []
        for has_letter, counts in zip(lettered, gram_counts(texts), strict=True):
            if not has_letter or not model.languages:
                langs.append(UNKNOWN)
                scores.append(0.0)
                rejected.append(True)
                continue
            cosines = model.vectors @ unit(counts, model.idf)
            best = int(cosines.argmax())
            langs.append(model.languages[best])
            scores.append(float(np.clip(cosines[best], 0, 1)))
            rejected.append(bool(cosines[best] < model.least[best]))
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64()),
                                           pa.array(rejected, pa.bool_())], ["lang", "score", "rejected"])

    return F.arrow_udf(predict, "struct<lang:string,score:double,rejected:boolean>")(text)


def run_language(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labelled ones of the training folds."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text", "lang"])
    model = learn(spark, docs.where(~held_out("doc_id")))
    found = docs.select("doc_id", held_out("doc_id").alias("held_out"), identify(model, "text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected")
