"""Recover who speaks in plain-text transcripts and render the turns in one canonical format.

Each line is reduced to a symbol: the kind of speaker marker it starts with and its shape.  A hidden Markov model,
whose states are a role opening or continuing a turn, is counted from transcripts with known
roles.  Viterbi decoding then finds the most likely states.  Long transcripts are cut into blocks:
the best score from any state before a block to any state at its end forms a small matrix, the matrices of a
transcript give the states at the cuts, and each block is decoded between them, so no transcript
must fit into one task.

Input rows are stretches of a transcript in order: ``conv_id``, ``part`` and ``text`` of any number
of lines.  Rows with a null conv_id form one transcript, a null part comes first, a null text is an
empty line.  Repeated rows are repeated lines.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.storage import stored

ROLES = ["system", "user", "assistant"]
#: State 2r: role r opens a turn; 2r + 1: it goes on.
STATES = 2 * len(ROLES)
MARKERS = [
    r"(?i)^(system|instructions?|context)$",
    r"(?i)^(user|human|question|q|customer|me|prompter)$",
    r"(?i)^(assistant|ai|bot|answer|a|agent|model)$",
]
MARKER = r"^\s*[\[<*#|]*\s*(\p{L}{1,20})\s*[\]>*|]*\s*[:>]\s*"
SHAPES = 4
SYMBOLS = (len(MARKERS) + 2) * SHAPES
#: Parts of a transcript decoded together.
BLOCK = 64


def symbol(line: Column) -> Column:
    """The line's marker kind (role, other name, none) and shape as one number."""
    name = F.regexp_extract(line, MARKER, 1)
    kind = F.when(name == "", 0)
    for i, pattern in enumerate(MARKERS):
        kind = kind.when(name.rlike(pattern), i + 1)
    body = F.length(F.regexp_replace(line, MARKER, ""))
    shape = F.when(F.trim(line) == "", 0).when(line.rlike(r"\?\s*$"), 1).when(body < 120, 2).otherwise(3)
    return (kind.otherwise(len(MARKERS) + 1) * SHAPES + shape).cast("int")


def to_lines(parts: DataFrame, *more: str) -> DataFrame:
    """One row per line, with its block and its place there."""
    part = F.coalesce(F.col("part").cast("long"), F.lit(-1))
    lines = F.posexplode(F.split(F.coalesce("text", F.lit("")), r"\r?\n")).alias("line", "text")
    return (parts.select("conv_id", part.alias("part"), F.floor(part / BLOCK).alias("block"), *more, lines)
            .withColumn("symbol", symbol(F.col("text"))))


@dataclass(frozen=True)
class RoleModel:
    """Log probabilities of the first state, of the next state and of each symbol in a state."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray


def learn(parts: DataFrame) -> RoleModel:
    """Count a model from transcripts whose rows, one or more lines each, are turns with a known ``role``."""
    role = F.array_position(F.array(*map(F.lit, ROLES)), F.col("role")).cast("int") - 1
    rows = to_lines(parts.where(F.col("role").isin(ROLES)), "role").withColumn("state", 2 * role + (F.col("line") > 0).cast("int"))
    order = Window.partitionBy("conv_id", "block").orderBy("part", "line")
    rows = rows.withColumn("before", F.lag("state").over(order))
    start, move, emit = np.ones(STATES), np.full((STATES, STATES), 0.1), np.full((STATES, SYMBOLS), 0.1)
    for before, state, sym, block, n in rows.groupBy("before", "state", "symbol", F.col("block") <= 0).count().collect():
        emit[state, sym] += n
        if before is not None:
            move[before, state] += n
        elif block:
            start[state] += n
    start[1::2] = 1e-9
    return RoleModel(np.log(start / start.sum()), np.log(move / move.sum(1, keepdims=True)), np.log(emit / emit.sum(1, keepdims=True)))


def _padded(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.diff(column.offsets.to_numpy())
    table = np.full((len(column), max(int(sizes.max(initial=0)), 1)), -1)
    table[np.arange(table.shape[1]) < sizes[:, None]] = column.flatten().to_numpy()
    return table, sizes


def decode(model: RoleModel, symbols: np.ndarray, sizes: np.ndarray, entry: np.ndarray, leave: np.ndarray) -> list[np.ndarray]:
    """Best states of many rows of symbols; ``entry`` scores the first state, ``leave`` (-1: any) fixes the last."""
    score = entry + model.emit[:, symbols[:, 0]].T
    back = np.zeros((*symbols.shape, STATES), np.int8)
    for t in range(1, symbols.shape[1]):
        ways = score[:, :, None] + model.move[None]
        going = t < sizes
        back[:, t] = np.where(going[:, None], ways.argmax(axis=1), np.arange(STATES))
        score = np.where(going[:, None], ways.max(axis=1) + model.emit[:, symbols[:, t]].T, score)
    state = np.where(leave < 0, score.argmax(axis=1), leave)
    path = np.zeros(symbols.shape, int)
    rows = np.arange(len(symbols))
    for t in range(symbols.shape[1] - 1, -1, -1):
        path[:, t] = state
        state = back[rows, t, state] if t else state
    return [p[:n] for p, n in zip(path, sizes, strict=True)]


def through(model: RoleModel, symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each row of symbols, the best score from each state before it to each state at its end."""
    score = model.move[None] + model.emit[:, symbols[:, 0]].T[:, None]
    for t in range(1, symbols.shape[1]):
        ahead = (score[:, :, :, None] + model.move[None, None]).max(axis=2) + model.emit[:, symbols[:, t]].T[:, None]
        score = np.where((t < sizes)[:, None, None], ahead, score)
    return score


def parse(spark: SparkSession, parts: DataFrame, model: RoleModel) -> DataFrame:
    """``conv_id``, ``turn``, ``piece``, ``role``, ``text`` and ``rendered`` of all turns.

    A turn that crosses blocks comes in several pieces; joined in order, ``rendered`` gives
    ``<|role|>``, the text without speaker markers, and ``<|end|>``.
    """
    key = F.struct(F.col("conv_id").isNull().alias("none"), F.coalesce("conv_id", F.lit(0)).alias("id")).alias("conv")
    lines = F.sort_array(F.collect_list(F.struct("part", "line", "symbol", "text"))).alias("lines")
    blocks = stored(spark, to_lines(parts).groupBy(key, "block").agg(lines), "transcript-blocks")
    order = Window.partitionBy("conv").orderBy("block")
    blocks = blocks.withColumn("symbols", F.col("lines.symbol"))
    several = blocks.groupBy("conv").agg(F.count("*").alias("n")).where("n > 1").select("conv")

    def matrix(column: pa.Array) -> pa.Array:
        return pa.array([m.ravel().tolist() for m in through(model, *_padded(column))], pa.list_(pa.float64()))

    def cuts(key: tuple, table: pa.Table) -> pa.Table:
        """States at the ends of a transcript's blocks, from their matrices alone."""
        table = table.sort_by("block")
        ways = np.array(table.column("matrix").to_pylist()).reshape(-1, STATES, STATES)
        first = np.array(table.column("first")[0].as_py())
        score, back = first, []
        for way in ways[1:]:
            back.append((score[:, None] + way).argmax(axis=0))
            score = (score[:, None] + way).max(axis=0)
        ends = [int(score.argmax())]
        for b in reversed(back):
            ends.append(int(b[ends[-1]]))
        ends.reverse()
        return pa.table({"conv": table.column("conv"), "block": table.column("block"),
                         "enter": pa.array([-1, *ends[:-1]], pa.int32()), "leave": pa.array(ends, pa.int32())})

    def opening(column: pa.Array) -> pa.Array:
        """The best score of each state at the end of a first block."""
        symbols, sizes = _padded(column)
        score = model.start + model.emit[:, symbols[:, 0]].T
        for t in range(1, symbols.shape[1]):
            ahead = (score[:, :, None] + model.move[None]).max(axis=1) + model.emit[:, symbols[:, t]].T
            score = np.where((t < sizes)[:, None], ahead, score)
        return pa.array(score.tolist(), pa.list_(pa.float64()))

    known = (blocks.join(several, "conv").select("conv", "block", F.arrow_udf(matrix, "array<double>")("symbols").alias("matrix"),
                                                 F.arrow_udf(opening, "array<double>")("symbols").alias("first"))
             .groupBy("conv").applyInArrow(cuts, f"conv {blocks.schema['conv'].dataType.simpleString()}, block long, enter int, leave int"))

    def states(symbols: pa.Array, enter: pa.Array, leave: pa.Array) -> pa.Array:
        enter, leave = enter.to_numpy(zero_copy_only=False), leave.to_numpy(zero_copy_only=False)
        entry = np.where((enter < 0)[:, None], model.start, model.move[np.maximum(enter, 0)])
        return pa.array([s.tolist() for s in decode(model, *_padded(symbols), entry, leave)], pa.list_(pa.int32()))

    none = F.lit(-1)
    decoded = (blocks.join(known, ["conv", "block"], "left")
               .withColumn("states", F.arrow_udf(states, "array<int>")("symbols", F.coalesce("enter", none), F.coalesce("leave", none)))
               .select("conv", "block", "lines", "states"))
    decoded = stored(spark, decoded, "transcript-states")
    opens = F.size(F.filter("states", lambda s: s % 2 == 0))
    counts = decoded.select("conv", "block", opens.alias("opens"), (F.get("states", F.lit(0)) % 2 == 0).alias("fresh"))
    counts = counts.select("conv", "block", F.coalesce(F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
                           .alias("earlier"), F.coalesce(F.lead("fresh").over(order), F.lit(True)).alias("closed"))
    line = F.posexplode(F.arrays_zip("lines", "states")).alias("at", "z")
    rows = decoded.join(counts, ["conv", "block"]).select("conv", "block", "closed", "earlier", F.size("states").alias("n"), "states", line)
    turn = F.col("earlier") + F.size(F.filter(F.slice("states", 1, F.col("at") + 1), lambda s: s % 2 == 0)) - 1
    rows = rows.select("conv", "block", "closed", "n", "at", turn.alias("turn"), F.col("z.states").alias("state"), F.col("z.lines.text").alias("text"))
    text = F.when(F.col("state") % 2 == 0, F.regexp_replace("text", MARKER, "")).otherwise(F.col("text"))
    pieces = (rows.groupBy("conv", "turn", "block").agg(
        F.sort_array(F.collect_list(F.struct("at", text.alias("text")))).alias("lines"), F.min_by("state", "at").alias("state"),
        (F.max("at") + 1 < F.first("n")).alias("inside"), F.first("closed").alias("closed")))
    role = F.element_at(F.array(*map(F.lit, ROLES)), (F.floor(F.col("state") / 2) + 1).cast("int"))
    body = F.array_join("lines.text", "\n")
    head = F.when(F.col("state") % 2 == 0, F.concat(F.lit("<|"), role, F.lit("|>\n"))).otherwise(F.lit("\n"))
    tail = F.when(F.col("inside") | F.col("closed"), F.lit("<|end|>")).otherwise(F.lit(""))
    return pieces.select(F.when(~F.col("conv.none"), F.col("conv.id")).alias("conv_id"), "turn", F.col("block").alias("piece"),
                         role.alias("role"), body.alias("text"), F.concat(head, body, tail).alias("rendered"))
