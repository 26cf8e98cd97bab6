"""Web access-log analysis: parse lines into typed requests, then count and rank them.

A line is valid when the whole line reads

    ADDRESS F2 F3 [dd/Mon/yyyy:HH:mm:ss +hhmm] "METHOD PATH PROTOCOL" STATUS SIZE[ anything]

with a real calendar date and time.  Parsing is one regular-expression pass per line
(capturing every group at once) inside the JVM, and timestamps are computed from
the written fields and offset by integer arithmetic, so the session time zone plays no part.
Invalid lines are kept, flagged, never fatal.  Every report is a hash aggregate combined
map-side, so one address sending a tenth of all lines is pre-counted in every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.timefmt import MICROS_PER_SECOND, utc_day
from tessera.sources.tables import read_table

MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"

# Whole-line pattern; request parts hold neither spaces nor quotes.  (?s) and \z: a line
# break is "anything" only after the size and a space, never a silent line end.
LOG_LINE = (
    r"(?s)^([^ ]+) [^ ]+ [^ ]+ "
    r"\[([0-9]{2})/(" + MONTHS + r")/([0-9]{4}):([0-9]{2}):([0-9]{2}):([0-9]{2}) ([+-])([0-9]{2})([0-9]{2})\] "
    r'"([^ "]+) ([^ "]+) ([^ "]+)" ([0-9]{3}) ([0-9]+|-)(?: .*)?\z'
)
# Captured groups joined by spaces (no group can hold one): one pass yields every field.
LOG_FIELDS = ["ip", "dd", "mon", "yyyy", "hh", "mi", "ss", "sign", "off_h", "off_m",
              "method", "path", "protocol", "status", "size"]
_REPLACEMENT = " ".join(f"${i}" for i in range(1, len(LOG_FIELDS) + 1))

PARSED_COLUMNS = ["line_id", "ip", "ts", "local_hour", "method", "path", "protocol", "status", "size",
                  "is_valid"]
TOP_K = 10


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "access_lines", ["line_id", "server", "line"])


def lines_from_text(spark: SparkSession, path: str) -> DataFrame:
    """Access-log files as ``line_id, server, line`` rows; ``server`` is the file's path."""
    from tessera.sources.files import read_text_with_source

    return read_text_with_source(spark, path).select(
        "line_id", F.col("source_file").alias("server"), F.col("text").alias("line"))


def parse_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One typed row per line, keyed by ``line_id``; invalid lines have only ``is_valid`` false.

    ``keep`` names input columns to carry along (the rejects keep ``server`` and ``line``).
    Only projections over the scan, fused into one code-generated stage: no shuffle.
    """
    # One regex pass per line: a matching line is replaced by its captured fields joined by
    # spaces; any other line comes back unchanged.  A matching line's fourth space-separated
    # token starts with '[' while the replacement's fourth token is the year's digits, so
    # "changed" is exactly "matched".  The fields leave an explode of one element, past which
    # the optimizer moves no filter: a filter on the result would otherwise run the regex
    # again for every field it looks at.
    replaced = lines.select("line_id", *keep, "line",
                            F.regexp_replace(F.col("line"), LOG_LINE, _REPLACEMENT).alias("_replaced"))
    captured = replaced.select("line_id", *keep, F.explode(F.array(
        F.when(F.col("_replaced") != F.col("line"), F.split(F.col("_replaced"), " ")))).alias("_parts"))
    fields = captured.select(
        "line_id", *keep, F.col("_parts").isNotNull().alias("_match"),
        *[F.col("_parts").getItem(i).alias(f"_{name}") for i, name in enumerate(LOG_FIELDS)])
    c = {name: F.col(f"_{name}") for name in LOG_FIELDS}
    hh, mi, ss = (c[n].cast("int") for n in ("hh", "mi", "ss"))
    off_h, off_m = c["off_h"].cast("int"), c["off_m"].cast("int")
    clock_ok = (hh < 24) & (mi < 60) & (ss < 60) & (off_h < 24) & (off_m < 60)
    offset_s = F.when(c["sign"] == "-", -1).otherwise(1) * (off_h * 3600 + off_m * 60)
    # The calendar check is arithmetic: the day must not pass the month's last day.  No
    # date-pattern parsing, whose failures are expensive, runs per line.
    year, day = c["yyyy"].cast("int"), c["dd"].cast("int")
    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS.split("|")]), c["mon"]).cast("int")
    month_ok = (year >= 1) & (month >= 1)
    days_in_month = F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))
    date_ok = month_ok & (day >= 1) & F.when(month_ok, day <= days_in_month).otherwise(False)
    checked = fields.withColumn(
        "_valid", F.coalesce(F.col("_match") & date_ok & clock_ok, F.lit(False))
    ).withColumn("_day", F.when(F.col("_valid"), F.make_date(year, month, day)))
    valid = F.col("_valid")
    local_s = F.unix_date(F.col("_day")).cast("bigint") * 86400 + hh * 3600 + mi * 60 + ss
    size = F.when(c["size"] != "-", c["size"].try_cast("bigint"))
    return checked.select(
        "line_id",
        F.when(valid, c["ip"]).alias("ip"),
        F.when(valid, F.timestamp_micros((local_s - offset_s) * MICROS_PER_SECOND)).alias("ts"),
        F.when(valid, hh).alias("local_hour"),
        F.when(valid, c["method"]).alias("method"),
        F.when(valid, c["path"]).alias("path"),
        F.when(valid, c["protocol"]).alias("protocol"),
        F.when(valid, c["status"].cast("int")).alias("status"),
        F.when(valid, size).alias("size"),
        valid.alias("is_valid"),
        *keep,
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """The lines that do not parse, with their server and text, for inspection."""
    return parse_lines(lines, keep=("server", "line")).where(~F.col("is_valid")) \
        .select("line_id", "server", "line")


def valid_requests(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("is_valid"))


def total_requests(parsed: DataFrame) -> DataFrame:
    return parsed.agg(F.count_if(F.col("is_valid")).alias("requests"))


def requests_by_status(parsed: DataFrame) -> DataFrame:
    return valid_requests(parsed).groupBy("status").agg(F.count(F.lit(1)).alias("requests"))


def requests_by_hour(parsed: DataFrame) -> DataFrame:
    return valid_requests(parsed).groupBy("local_hour").agg(F.count(F.lit(1)).alias("requests"))


def top_addresses(parsed: DataFrame, k: int = TOP_K) -> DataFrame:
    return (
        valid_requests(parsed).groupBy("ip").agg(F.count(F.lit(1)).alias("requests"))
        .orderBy(F.col("requests").desc(), F.col("ip").asc()).limit(k)
    )


def top_pages(parsed: DataFrame, k: int = TOP_K) -> DataFrame:
    """Most requested pages, the query string (from the first '?') removed."""
    return (
        valid_requests(parsed).select(F.substring_index("path", "?", 1).alias("page"))
        .groupBy("page").agg(F.count(F.lit(1)).alias("requests"))
        .orderBy(F.col("requests").desc(), F.col("page").asc()).limit(k)
    )


def distinct_addresses_per_day(parsed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct client addresses per UTC day."""
    return (
        valid_requests(parsed).groupBy(utc_day(F.col("ts")).alias("day"))
        .agg(F.approx_count_distinct("ip", rsd).cast("double").alias("estimate"))
    )


def status_by_utc_hour(parsed: DataFrame) -> DataFrame:
    """Valid requests per (UTC hour, status)."""
    from tessera.functions.timefmt import utc_hour_start

    return (
        valid_requests(parsed).groupBy(utc_hour_start(F.col("ts")).alias("hour_start"), "status")
        .agg(F.count(F.lit(1)).alias("requests"))
    )


def report_counts(parsed: DataFrame) -> DataFrame:
    """Every report's counts in one pass: a grouping-sets aggregate over the valid requests.

    One scan and one shuffle give (report, item, requests) for the total, each status, each
    written hour, each address and each page; every grouping set is combined map-side.
    """
    valid = valid_requests(parsed).select(
        F.col("status").cast("string").alias("status"), F.col("local_hour").cast("string").alias("hour"),
        "ip", F.substring_index("path", "?", 1).alias("page"))
    keys = ["status", "hour", "ip", "page"]
    counts = valid.groupingSets([[], ["status"], ["hour"], ["ip"], ["page"]], *keys).agg(
        F.count(F.lit(1)).alias("requests"), *[F.grouping(k).alias(f"_g_{k}") for k in keys])
    report = F.when(F.col("_g_status") == 0, "status").when(F.col("_g_hour") == 0, "hour") \
        .when(F.col("_g_ip") == 0, "ip").when(F.col("_g_page") == 0, "page").otherwise("total")
    item = F.coalesce(*[F.when(F.col(f"_g_{k}") == 0, F.col(k)) for k in keys], F.lit(""))
    return counts.select(report.alias("report"), item.alias("item"), "requests")


def report_table(parsed: DataFrame, k: int = TOP_K) -> DataFrame:
    """All reports in one long table of (report, item, requests), one aggregate per report."""
    parts = [
        total_requests(parsed).select(F.lit("total").alias("report"), F.lit("").alias("item"), "requests"),
        requests_by_status(parsed).select(F.lit("status"), F.col("status").cast("string"), "requests"),
        requests_by_hour(parsed).select(F.lit("hour"), F.col("local_hour").cast("string"), "requests"),
        top_addresses(parsed, k).select(F.lit("ip"), F.col("ip"), "requests"),
        top_pages(parsed, k).select(F.lit("page"), F.col("page"), "requests"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.union(p)
    return out


def reports_from_counts(counts: DataFrame, k: int = TOP_K) -> dict[str, DataFrame]:
    """The five reports from the table ``report_counts`` wrote; the top lists keep k rows."""
    def rows(report: str) -> DataFrame:
        return counts.where(F.col("report") == report)

    def top(report: str) -> DataFrame:
        return rows(report).orderBy(F.col("requests").desc(), F.col("item").asc()).limit(k)

    total = counts.where(F.col("report") == "total").select("report", "item", "requests")
    return {
        "total": total,
        "by_status": rows("status"),
        "by_hour": rows("hour"),
        "top_ips": top("ip"),
        "top_pages": top("page"),
    }


def write_requests(parsed: DataFrame, path: str) -> None:
    """Write the typed request table as Parquet to a new folder."""
    parsed.write.parquet(path)


def run_parse_job(spark: SparkSession, lines: DataFrame, output_path: str) -> DataFrame:
    """Parse once, write the typed table (invalid lines kept, flagged) and read it back."""
    write_requests(parse_lines(lines), output_path)
    return spark.read.parquet(output_path).select(*PARSED_COLUMNS)


def run_report_job(spark: SparkSession, lines: DataFrame, output_folder: str, k: int = TOP_K) -> DataFrame:
    """Parse once, keep invalid lines apart, write each report as a table, return them all.

    The typed table (invalid lines flagged) is written first.  From it, one grouping-sets
    aggregate computes every report's counts in a single scan of four columns and is written
    once; the five report tables are cut from that small table.  No total row is lost when
    no line is valid.
    """
    parsed_path = f"{output_folder}/requests"
    parse_lines(lines, keep=("server", "line")).write.parquet(parsed_path)
    stored = spark.read.parquet(parsed_path)
    stored.where(~F.col("is_valid")).select("line_id", "server", "line").write.parquet(f"{output_folder}/rejected")
    counts_path = f"{output_folder}/counts"
    report_counts(stored).unionByName(
        total_requests(stored).where(F.col("requests") == 0)
        .select(F.lit("total").alias("report"), F.lit("").alias("item"), "requests")
    ).write.parquet(counts_path)
    counts = spark.read.parquet(counts_path)
    for name, df in reports_from_counts(counts, k).items():
        df.write.parquet(f"{output_folder}/{name}")
    saved = [spark.read.parquet(f"{output_folder}/{name}") for name in
             ("total", "by_status", "by_hour", "top_ips", "top_pages")]
    out = saved[0]
    for df in saved[1:]:
        out = out.unionByName(df)
    return out


# ---- jobs over a folder of input tables -------------------------------------------------


def run_parse(spark, folder):
    from tessera.session import run_folder

    return run_parse_job(spark, read_lines(spark, folder), run_folder(spark, "requests"))


def run_rejected(spark, folder):
    return rejected_lines(read_lines(spark, folder))


def _parsed(spark, folder):
    return parse_lines(read_lines(spark, folder))


def run_total(spark, folder):
    return total_requests(_parsed(spark, folder))


def run_by_status(spark, folder):
    return requests_by_status(_parsed(spark, folder))


def run_by_hour(spark, folder):
    return requests_by_hour(_parsed(spark, folder))


def run_top_addresses(spark, folder):
    return top_addresses(_parsed(spark, folder))


def run_top_pages(spark, folder):
    return top_pages(_parsed(spark, folder))


def run_distinct_addresses_per_day(spark, folder):
    return distinct_addresses_per_day(_parsed(spark, folder))


def run_status_by_utc_hour(spark, folder):
    return status_by_utc_hour(_parsed(spark, folder))


def run_report(spark, folder):
    from tessera.session import run_folder

    return run_report_job(spark, read_lines(spark, folder), run_folder(spark, "log-report"))


# ---- reference SQL (DuckDB) ---------------------------------------------------------------

PARSED_SQL = r"""
WITH m AS (
  SELECT line_id, line,
         regexp_full_match(line, '([^ ]+) [^ ]+ [^ ]+ \[([0-9]{2})/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/([0-9]{4}):([0-9]{2}):([0-9]{2}):([0-9]{2}) ([+-][0-9]{4})\] "([^ "]+) ([^ "]+) ([^ "]+)" ([0-9]{3}) ([0-9]+|-)( .*)?', 's') AS ok
  FROM access_lines),
g AS (
  SELECT line_id, ok,
         regexp_extract(line, '^([^ ]+) [^ ]+ [^ ]+ \[([^\]]*)\] "([^ "]+) ([^ "]+) ([^ "]+)" ([0-9]{3}) ([0-9]+|-)',
                        ['ip', 'stamp', 'method', 'path', 'protocol', 'status', 'size']) AS f
  FROM m),
t AS (
  SELECT line_id, ok, f,
         try_strptime(f.stamp, '%d/%b/%Y:%H:%M:%S %z') AS ts,
         TRY_CAST(substr(f.stamp, 13, 2) AS INTEGER) AS local_hour
  FROM g)
SELECT line_id,
       CASE WHEN v THEN f.ip END AS ip,
       CASE WHEN v THEN ts END AS ts,
       CASE WHEN v THEN local_hour END AS local_hour,
       CASE WHEN v THEN f.method END AS method,
       CASE WHEN v THEN f.path END AS path,
       CASE WHEN v THEN f.protocol END AS protocol,
       CASE WHEN v THEN TRY_CAST(f.status AS INTEGER) END AS status,
       CASE WHEN v AND f.size <> '-' THEN TRY_CAST(f.size AS BIGINT) END AS size,
       v AS is_valid
FROM (SELECT *, coalesce(ok AND ts IS NOT NULL, false) AS v FROM t)
"""

REJECTED_SQL = f"""
SELECT a.line_id, a.server, a.line FROM access_lines a JOIN ({PARSED_SQL}) p USING (line_id)
WHERE NOT p.is_valid
"""

TOTAL_SQL = f"SELECT count(*) FILTER (WHERE is_valid) AS requests FROM ({PARSED_SQL})"
BY_STATUS_SQL = f"SELECT status, count(*) AS requests FROM ({PARSED_SQL}) WHERE is_valid GROUP BY status"
BY_HOUR_SQL = f"SELECT local_hour, count(*) AS requests FROM ({PARSED_SQL}) WHERE is_valid GROUP BY local_hour"
TOP_ADDRESSES_SQL = f"""
SELECT ip, count(*) AS requests FROM ({PARSED_SQL}) WHERE is_valid GROUP BY ip
ORDER BY requests DESC, ip ASC LIMIT 10
"""
TOP_PAGES_SQL = f"""
SELECT split_part(path, '?', 1) AS page, count(*) AS requests FROM ({PARSED_SQL}) WHERE is_valid
GROUP BY page ORDER BY requests DESC, page ASC LIMIT 10
"""
REPORT_SQL = f"""
SELECT 'total' AS report, '' AS item, requests FROM ({TOTAL_SQL})
UNION ALL SELECT 'status', CAST(status AS VARCHAR), requests FROM ({BY_STATUS_SQL})
UNION ALL SELECT 'hour', CAST(local_hour AS VARCHAR), requests FROM ({BY_HOUR_SQL})
UNION ALL SELECT 'ip', ip, requests FROM ({TOP_ADDRESSES_SQL})
UNION ALL SELECT 'page', page, requests FROM ({TOP_PAGES_SQL})
"""
STATUS_BY_UTC_HOUR_SQL = f"""
SELECT date_trunc('hour', ts AT TIME ZONE 'UTC') AS hour_start, status, count(*) AS requests
FROM ({PARSED_SQL}) WHERE is_valid GROUP BY ALL
"""
