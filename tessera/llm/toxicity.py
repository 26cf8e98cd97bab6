"""Toxicity scores from a support vector machine over a gapped string kernel.

Two words are alike as far as they share letter triples in order, gaps allowed at a discount, so
``idi-ot`` and ``idxiot`` stay close to ``idiot`` and unseen endings close to known stems.  The
kernel is reduced to a few landmark words (Nyström) and a linear SVM is trained there.  Training
sentences carry the label of their document; as most sentences of a toxic document are harmless,
the first examples are words whose stems stand in toxic sentences significantly more often than in clean ones
of the same language, and each round adds the most suspicious words of sentences.  A stem may also come about by
chance in clean texts, so a text is judged by its worst word, by all its suspicious words together and by its length;
labelled texts tell how these map to a probability.

Because the kernel is a sum over triples, the trained machine folds into one weight per triple, so
scoring costs the same however many landmarks there are.  Symbols inside words are dropped and
runs of single letters are read as one word.

Null and empty texts score like a harmless word.  Labels that are null teach nothing; without both
kinds of labels every text scores 0.
"""

from __future__ import annotations

from array import array
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.arrowtext import as_text, slices, words
from tessera.llm.folds import held_out
from tessera.llm.storage import stored
from tessera.sources.tables import read_table

#: Largest distance between the first and last letter of a triple, and the discount per letter.
SPAN = 4
DECAY = 0.7
CODES = 1 << 16
LANDMARKS = 192
#: Labelled documents of each kind to learn from: one half for sentences, one for probabilities.
DOCUMENTS = 6_000
SENTENCES = 30_000
NEGATIVES = 10_000
ROUNDS = 2
#: Words taken apart together.
AT_ONCE = 10_000
#: Letters of a stem that alone can make a word suspicious.
STEM = 5
#: Standard deviations above chance from which a stem is suspicious; millions of stems stay below it by chance.
SURPRISE = 6.0
#: Languages whose rates are told apart; the rarer ones share one.
LANGUAGES = 16
LETTER_RUN = 4

STEPS = [(a, b, DECAY ** (b - 2)) for b in range(2, SPAN + 1) for a in range(1, b)]
LETTERS = np.array([chr(i).isalpha() for i in range(1 << 16)])


@dataclass(frozen=True)
class Triples:
    """Letter triples of many words: the word, the hashed triple and the weight of each."""

    word: np.ndarray
    code: np.ndarray
    weight: np.ndarray
    words: int

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.word, self.weight * weights[self.code], self.words)


def triples(texts: list[str]) -> Triples:
    """Triples of lower-cased words, each put between marks for its start and end."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    letters = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    word = np.repeat(np.arange(len(texts)), sizes)
    keep = LETTERS[np.minimum(letters, LETTERS.size - 1)]
    letters, word = letters[keep], word[keep]
    sizes = np.bincount(word, minlength=len(texts))
    ends = np.cumsum(sizes)
    letters = np.insert(letters, np.stack([ends - sizes, ends], 1).ravel(), np.tile(np.array([1, 2], np.uint32), len(texts)))
    word = np.repeat(np.arange(len(texts)), sizes + 2)
    found = []
    for a, b, weight in STEPS:
        if len(letters) <= b:
            continue
        same = np.flatnonzero(word[b:] == word[:-b])
        code = (letters[same] * np.uint32(0x9E3779B1) + letters[same + a]) * np.uint32(0x85EBCA6B) + letters[same + b]
        code = (code ^ (code >> np.uint32(15))) * np.uint32(0xC2B2AE35) >> np.uint32(16)
        found.append((word[same].astype(np.int32), code, np.full(len(same), weight, np.float32)))
    if not found:
        return Triples(np.zeros(0, int), np.zeros(0, int), np.zeros(0), len(texts))
    word, code, weight = map(np.concatenate, zip(*found, strict=True))
    length = np.sqrt(np.bincount(word, weight**2, len(texts)))
    return Triples(word, code, weight / length[word], len(texts))


@dataclass(frozen=True)
class Machine:
    """A weight for each triple, and how the evidence in a text maps to a probability."""

    weights: np.ndarray
    bias: float = 0.0
    slopes: np.ndarray = field(default_factory=lambda: np.array([1.0, 0.0, 0.0]))
    shift: float = 0.0

    def margins(self, texts: list[str]) -> np.ndarray:
        """The margin of each word; harmless words reach -1 at least."""
        parts = [triples(texts[i:i + AT_ONCE]).scores(self.weights) for i in range(0, len(texts), AT_ONCE)]
        return np.maximum(np.concatenate([*parts, np.zeros(0)]) + self.bias, -1)

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """For each text its worst margin and, as logarithms, the sum of its suspicious margins and its number of words.

        The length only tells how many suspicious words chance explains; without any it is left at 0.
        """
        worst, total, size = np.full(len(texts), -1.0), np.zeros(len(texts)), np.zeros(len(texts))
        rows, codes, distinct = words(texts)
        if len(rows):
            lowered = pc.utf8_lower(distinct)
            margins = self.margins(lowered.to_pylist())[codes]
            single = (pc.utf8_length(distinct).to_numpy(zero_copy_only=False) == 1)[codes]
            starts = np.flatnonzero(single & np.r_[True, ~single[:-1] | (rows[1:] != rows[:-1])])
            if len(starts):
                stops = np.flatnonzero(single & np.r_[~single[1:] | (rows[1:] != rows[:-1]), True]) + 1
                long = stops - starts >= LETTER_RUN
                runs = ["".join(lowered.take(pa.array(codes[a:b])).to_pylist())
                        for a, b in zip(starts[long], stops[long], strict=True)]
                if runs:
                    rows, margins = np.r_[rows, rows[starts[long]]], np.r_[margins, self.margins(runs)]
            np.maximum.at(worst, rows, margins)
            total = np.bincount(rows, np.maximum(margins, 0), len(texts))
            size = np.bincount(rows, minlength=len(texts))
        return np.stack([worst, np.log1p(total), np.log1p(size) * (total > 0)], axis=1)

    def worst(self, texts: pa.Array) -> np.ndarray:
        """The margin of the most toxic word of each text."""
        return self.evidence(texts)[:, 0]

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(evidence @ self.slopes + self.shift, -30, 30)))


def squared_hinge(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """The linear SVM with squared hinge loss, by Newton steps."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        active = y * (x @ w) < 1
        a = x[active] * weight[active, None]
        new = np.linalg.solve(a.T @ x[active] + ridge * np.eye(len(w)), a.T @ y[active])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def stems(vocabulary: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a word and a stem in it, by number; a stem at the start of words is one of its own."""
    numbers: dict[str, int] = {}
    word, stem = array("i"), array("i")
    for i, text in enumerate(vocabulary):
        marked = f"^{text}"
        for part in dict.fromkeys(marked[at:at + STEM + 1] for at in range(max(1, len(marked) - STEM))):
            word.append(i)
            stem.append(numbers.setdefault(part, len(numbers)))
    return np.frombuffer(word, np.int32), np.frombuffer(stem, np.int32)


def surprise(held: np.ndarray, total: np.ndarray) -> np.ndarray:
    """How far toxic sentences hold stems more often than clean ones of the same language.

    ``held`` (stem, language, kind) and ``total`` (language, kind) count words.  The result is the signed root of
    the likelihood ratio, about a standard normal deviate for stems that tell nothing; the highest language counts.
    """
    rate = total / np.maximum(total.sum(axis=1, keepdims=True), 1)
    usual = held.sum(axis=2, keepdims=True) * rate
    ratio = 2 * (held * np.log(np.maximum(held, 1e-9) / np.maximum(usual, 1e-9))).sum(axis=2)
    return (np.sqrt(np.maximum(ratio, 0)) * np.sign(held[:, :, 1] - usual[:, :, 1])).max(axis=1)


def suspicious(vocabulary: list[str], count: np.ndarray) -> np.ndarray:
    """Words with a stem that toxic sentences hold more often than chance explains.

    ``count`` has the number of clean and of toxic sentences for each language, kind and word.  The most telling stem
    is taken first and its words are set aside, so that stems which only overlap with it do not count.
    """
    word, stem = stems(vocabulary)
    by_word = np.searchsorted(word, np.arange(len(vocabulary) + 1))
    order = np.argsort(stem, kind="stable")
    by_stem = np.searchsorted(stem[order], np.arange(stem.max(initial=-1) + 2))
    total = count.sum(axis=2).astype(float)
    held = np.stack([np.bincount(stem, c[word], len(by_stem) - 1) for c in count.reshape(-1, len(vocabulary))], axis=1)
    held = held.reshape(-1, *total.shape)
    score = surprise(held, total)
    free = np.ones(len(vocabulary), bool)
    while len(score) and score[best := int(score.argmax())] > SURPRISE:
        own = word[order[by_stem[best]:by_stem[best + 1]]]
        own = own[free[own]]
        free[own] = False
        for i in own:
            held[stem[by_word[i]:by_word[i + 1]]] -= count[:, :, i]
        touched = np.unique(np.concatenate([stem[by_word[i]:by_word[i + 1]] for i in own]))
        score[touched] = surprise(held[touched], total)
        score[best] = 0
    return np.flatnonzero(~free)


def fit_words(toxic: list[list[str]], clean: list[list[str]], languages: tuple[list[int], list[int]] | None = None,
              landmarks: int = LANDMARKS) -> Machine:
    """A machine learned from the words of toxic and clean sentences; ``languages`` has a number for each of them."""
    vocabulary = sorted({w for s in toxic for w in s} | {w for s in clean for w in s})
    index = {w: i for i, w in enumerate(vocabulary)}
    coded = {kind: [[index[w] for w in set(s)] for s in sentences] for kind, sentences in ((0, clean), (1, toxic))}
    spoken = languages or ([0] * len(toxic), [0] * len(clean))
    rates = np.zeros((max([*spoken[0], *spoken[1]], default=0) + 1, 2, len(vocabulary)), np.int32)
    for kind, of in ((1, spoken[0]), (0, spoken[1])):
        np.add.at(rates, (np.repeat(np.array(of, int), [len(s) for s in coded[kind]]), kind,
                          np.array([i for s in coded[kind] for i in s], int)), 1)
    coded = {kind: [s for s in sentences if s] for kind, sentences in coded.items()}
    count = rates.sum(axis=0)
    positive = suspicious(vocabulary, rates)
    if not len(positive):
        return Machine(np.zeros(CODES, np.float32), -1.0)
    common = np.argsort(-count[0], kind="stable")
    every = np.unique(np.concatenate([positive[np.argsort(-count[1, positive], kind="stable")][:landmarks // 2], common[:landmarks // 4],
                                      common[::max(1, len(common) // (landmarks // 4))][:landmarks // 4]]))
    table = np.zeros((len(every), CODES), np.float32)
    marks = triples([vocabulary[i] for i in every])
    np.add.at(table, (marks.word, marks.code), marks.weight)
    values, vectors = np.linalg.eigh((table @ table.T).astype(float))
    good = values > 1e-4
    root = vectors[:, good] / np.sqrt(values[good])

    def mapped(chosen: np.ndarray) -> np.ndarray:
        t = triples([vocabulary[i] for i in chosen])
        kernel = np.stack([t.scores(row) for row in table], axis=1)
        return np.c_[kernel @ root, np.ones(len(chosen))]

    negative = np.flatnonzero(count[0] > 0)
    negative = np.setdiff1d(negative[:: max(1, len(negative) // NEGATIVES)], positive)
    seen = np.flatnonzero(count[1] > 1)
    for _ in range(ROUNDS):
        chosen = np.concatenate([positive, negative])
        y = np.concatenate([np.ones(len(positive)), -np.ones(len(negative))])
        balance = np.where(y > 0, len(negative) / max(len(positive), 1) / 4, 1.0)
        w = squared_hinge(mapped(chosen), y, balance)
        weights = table.T @ (root @ w[:-1])
        machine = Machine(weights.astype(np.float32), float(w[-1]))
        margins = machine.margins(vocabulary)
        worst = {kind: np.unique([s[int(margins[s].argmax())] for s in coded[kind]]) for kind in (0, 1)}
        found = worst[1][(margins[worst[1]] > 0) & (count[0, worst[1]] == 0)]
        positive = np.union1d(positive, found[np.isin(found, seen)])
        hard = worst[0][np.argsort(-margins[worst[0]])[:NEGATIVES // 4]]
        negative = np.setdiff1d(np.union1d(negative, hard), positive)
    return machine


def logistic(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, float]:
    """Slopes and shift of a logistic curve through the evidence in labelled texts, softened targets."""
    target = np.where(y > 0, (y.sum() + 1) / (y.sum() + 2), 1 / ((y == 0).sum() + 2))
    design, w = np.c_[x, np.ones(len(x))], np.zeros(x.shape[1] + 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        step = np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(len(w)),
                               design.T @ (target - p) - 1e-3 * w)
        w = w + np.clip(step, -5, 5)
    return w[:-1], float(w[-1])


def sentence_words(column: pa.Array) -> list[list[str]]:
    """Lower-cased words of each sentence, letters only."""
    texts = pc.replace_substring_regex(pc.utf8_lower(as_text(column)), r"[^\pL\s]", "")
    return [t.split() for t in texts.to_pylist()]


def learn(spark: SparkSession, docs: DataFrame, labels: DataFrame, documents: int = DOCUMENTS,
          sentences: int = SENTENCES) -> Machine:
    """Train on up to so many labelled documents and sentences of each kind (``toxic`` 0 and 1)."""
    known = labels.select("doc_id", F.col("toxic").cast("int")).where("toxic is not null").join(docs.select("doc_id"), "doc_id")
    per_kind = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    if not per_kind.get(1) or not per_kind.get(0):
        return Machine(np.zeros(CODES, np.float32), -1.0, np.zeros(3), -30.0)
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003
    share = F.when(F.col("toxic") == 1, documents / per_kind[1]).otherwise(documents / per_kind[0])
    most = documents / min(per_kind[0], per_kind[1])
    spoken = F.coalesce("lang", F.lit("")) if "lang" in docs.columns else F.lit("")
    # written first, so that Spark sees how short the list is and leaves the texts of all other documents where they are
    picked = stored(spark, known.where(chance < share), "toxicity-picked")
    sample = stored(spark, docs.select("doc_id", "text", spoken.alias("lang")).where((chance < most) & F.col("text").isNotNull())
                    .join(picked, "doc_id").withColumn("half", F.hash("doc_id") % 2 == 0), "toxicity-sample")
    split = stored(spark, sample.where("half").select("toxic", "lang", F.explode(F.split("text", r"[.!?\n]+")).alias("sentence"))
                   .where("length(sentence) > 2").distinct(), "toxicity-sentences")
    usual = [r["lang"] for r in split.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(LANGUAGES - 1).collect()]
    found, languages = {}, {}
    for kind in (0, 1):
        of = split.where(F.col("toxic") == kind)
        part = F.pmod(F.xxhash64("sentence"), F.lit(1_000_003)) / 1_000_003
        table = of.where(part < sentences / max(of.count(), 1)).select("sentence", "lang").toArrow()
        found[kind] = sentence_words(table.column("sentence"))
        languages[kind] = pc.fill_null(pc.index_in(table.column("lang"), pa.array(usual, pa.string())), len(usual)).to_pylist()
    machine = fit_words(found[1], found[0], (languages[1], languages[0]))
    seen = sample.where("not half").select("toxic", evidence(machine, "text").alias("evidence")).toArrow()
    kinds = seen.column("toxic").to_numpy()
    slopes, shift = machine.slopes * 4, 0.0
    if len(set(kinds)) == 2:
        slopes, shift = logistic(np.array(seen.column("evidence").to_pylist(), float), kinds)
    # classes were sampled at different rates; the shift puts the usual share back
    rates = min(1, documents / per_kind[1]) / min(1, documents / per_kind[0])
    return Machine(machine.weights, machine.bias, slopes, shift - float(np.log(rates)))


def _evidence(machine: Machine, column: pa.Array) -> np.ndarray:
    return np.concatenate([machine.evidence(part) for part in slices(as_text(column), 4 << 20)] or [np.zeros((0, 3))])


def evidence(machine: Machine, text: Column | str) -> Column:
    """What speaks for a text being toxic, see ``Machine.evidence``."""
    return F.arrow_udf(lambda column: pa.array(list(_evidence(machine, column)), pa.list_(pa.float64())), "array<double>")(text)


def toxicity(machine: Machine, text: Column | str) -> Column:
    """The probability that a text is labelled toxic."""
    return F.arrow_udf(lambda column: pa.array(machine.probability(_evidence(machine, column))), "double")(text)


def run_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a machine trained on the labelled ones of the training folds."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text", "lang"])
    machine = learn(spark, docs.where(~held_out("doc_id")), read_table(spark, folder, "labels"))
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"), toxicity(machine, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
