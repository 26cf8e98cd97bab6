"""Visits in a web access log: requests of one address with no long pause between them.

Time is cut into slots as long as the pause that ends a visit, so all requests of an address in one
slot belong to the same visit and are counted together without being ordered.  Only the slots of an
address are then put in order and stitched where the pause between them is short enough.  An address
that sends a tenth of the log is summed up in every task first, and leaves one row per slot and page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.timefmt import MICROS_PER_SECOND
from tessera.operators.timelines import with_neighbour
from tessera.plans.weblogs import PARSED_SQL, parse_lines, read_lines, valid_requests
from tessera.session import run_folder
from tessera.sources.tables import write_table

PAUSE_SECONDS = 30 * 60
ERROR_STATUS = 400


def page_of(path: Column) -> Column:
    """The path without its query string."""
    return F.substring_index(path, "?", 1)


def time_slot(pause_seconds: int) -> Column:
    """The number of the slot, as long as the pause that ends a visit, in which a request falls."""
    return F.floor(F.unix_micros("ts") / (pause_seconds * MICROS_PER_SECOND))


def written_requests(lines: DataFrame, folder: str) -> DataFrame:
    """The parsed lines, written to ``folder`` before any filter: one before would repeat the parsing for each condition."""
    return write_table(parse_lines(lines).select("line_id", "ip", "ts", "path", "status", "is_valid"), folder)


def _totals() -> list[Column]:
    return [F.sum("requests").alias("requests"), F.sum("errors").alias("errors"), F.min("first").alias("first"),
            F.max("last").alias("last")]


def slot_counts(parsed: DataFrame, pause_seconds: int = PAUSE_SECONDS) -> DataFrame:
    """Requests and errors per address, time slot and page, with the first and the last request."""
    place = F.struct("ts", "line_id")
    return valid_requests(parsed).groupBy("ip", time_slot(pause_seconds).alias("slot"), page_of(F.col("path")).alias("page")).agg(
        F.count("*").alias("requests"), F.count_if(F.col("status") >= ERROR_STATUS).alias("errors"),
        F.min(place).alias("first"), F.max(place).alias("last"))


def visit_of_slot(slots: DataFrame, pause_seconds: int = PAUSE_SECONDS) -> DataFrame:
    """``ip``, ``slot`` and ``visit``, the time at which the slot's visit began."""
    spans = slots.groupBy("ip", "slot").agg(F.min("first.ts").alias("start"), F.max("last.ts").alias("end"))
    order = Window.partitionBy("ip").orderBy("slot")
    pause = F.unix_micros("start") - F.unix_micros(F.lag("end").over(order))
    begins = F.when(F.coalesce(pause > pause_seconds * MICROS_PER_SECOND, F.lit(True)), F.col("start"))
    return (spans.withColumn("begins", begins)
            .select("ip", "slot", F.last("begins", ignorenulls=True).over(order).alias("visit")))


def visits(slots: DataFrame, pause_seconds: int = PAUSE_SECONDS) -> DataFrame:
    """One row per visit, from the counts of ``slot_counts``."""
    pages = (slots.join(visit_of_slot(slots, pause_seconds), ["ip", "slot"])
             .groupBy("ip", "visit", "page").agg(*_totals()))
    return pages.groupBy("ip", "visit").agg(
        *_totals(), F.count("*").alias("pages"), F.min_by("page", "first").alias("entry_page"),
        F.max_by("page", "last").alias("exit_page"),
    ).select("ip", F.col("visit").alias("started_at"), F.col("last.ts").alias("ended_at"), "requests", "pages",
             "entry_page", "exit_page", "errors")


def run_visits_job(lines: DataFrame, output_folder: str, pause_seconds: int = PAUSE_SECONDS) -> DataFrame:
    """Parse the log once, write the table of visits to ``output_folder`` and return it."""
    slots = write_table(slot_counts(written_requests(lines, f"{output_folder}/requests"), pause_seconds), f"{output_folder}/slots")
    return write_table(visits(slots, pause_seconds), f"{output_folder}/visits")


def page_flow(requests: DataFrame, pause_seconds: int = PAUSE_SECONDS) -> DataFrame:
    """How often each page leads to each next page of a visit, and the share of its requests that do.

    ``requests`` hold ip, slot, ts, line_id and page.  ``next_page`` is NULL where visits end; a reload leads from a
    page to itself.
    """
    steps = with_neighbour(requests, ["ip"], "slot", ["ts", "line_id"], F.struct("ts", "page"), "next", following=True)
    pause = F.unix_micros("next.ts") - F.unix_micros("ts")
    moves = steps.groupBy("page", F.when(pause <= pause_seconds * MICROS_PER_SECOND, F.col("next.page")).alias("next_page")) \
        .agg(F.count("*").alias("moves"))
    return moves.withColumn("share", F.col("moves") / F.sum("moves").over(Window.partitionBy("page")))


def run_page_flow_job(lines: DataFrame, output_folder: str, pause_seconds: int = PAUSE_SECONDS) -> DataFrame:
    """Parse the log once, write the table of moves between pages to ``output_folder`` and return it."""
    requests = valid_requests(written_requests(lines, f"{output_folder}/requests")).select(
        "ip", time_slot(pause_seconds).alias("slot"), "ts", "line_id", page_of(F.col("path")).alias("page"))
    return write_table(page_flow(requests, pause_seconds), f"{output_folder}/flow")


# ---- jobs over a folder of input tables -------------------------------------------------


def run_visits(spark: SparkSession, folder: str) -> DataFrame:
    return run_visits_job(read_lines(spark, folder), run_folder(spark, "visits"))


def run_page_flow(spark: SparkSession, folder: str) -> DataFrame:
    return run_page_flow_job(read_lines(spark, folder), run_folder(spark, "page-flow"))


# ---- reference SQL (DuckDB) over the parsed requests and their visits ----------------------

PAGE_FLOW_SQL = f"""
WITH r AS (SELECT ip, ts, line_id, split_part(path, '?', 1) AS page FROM ({PARSED_SQL}) WHERE is_valid),
n AS (SELECT page, ts, lead(ts) OVER w AS next_ts, lead(page) OVER w AS next_page
      FROM r WINDOW w AS (PARTITION BY ip ORDER BY ts, line_id)),
m AS (SELECT page, CASE WHEN next_ts - ts <= INTERVAL 30 MINUTE THEN next_page END AS next_page, count(*) AS moves
      FROM n GROUP BY ALL)
SELECT page, next_page, moves, moves / sum(moves) OVER (PARTITION BY page) AS share FROM m
"""
