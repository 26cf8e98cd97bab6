"""Sales ETL: a JSON Lines feed becomes typed, enriched transactions and two revenue reports.

The feed (``line_id, source_file, received_at, payload``) holds one JSON object per line,
with dirty lines mixed in.  Parsing, validation and enrichment are one projection over the
scan (no shuffle); the reports are a partial aggregate, one exchange on the group key and a
final aggregate.  Amounts are exact decimals throughout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.money import AMOUNT, FINE_AMOUNT, PRICE, dec
from tessera.functions.timefmt import utc_day
from tessera.operators.timelines import with_neighbour, with_position
from tessera.session import run_folder
from tessera.sources.tables import read_table, write_table

FEED_SCHEMA = "line_id bigint, source_file string, received_at timestamp, payload string"

# Fields of a sale object, in output order.
SALE_FIELDS = ["transaction_id", "date", "product", "quantity", "price", "region"]

# Category of each known product (exact, case-sensitive match); every other product is Other.
PRODUCT_CATEGORIES = {
    "Laptop": "Electronics",
    "Mouse": "Accessories",
    "Keyboard": "Accessories",
    "Monitor": "Peripherals",
}
OTHER_CATEGORY = "Other"

DISCOUNT_MIN_QUANTITY = 3
DISCOUNT_RATE = "0.05"

WHOLE_NUMBER = r"^-?[0-9]+\z"
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
#: A text field that holds a JSON number.
NUMBER_AS_TEXT = r'"(?:transaction_id|date|product|region)"\s*:\s*[-0-9]'
#: Everything up to the next JSON number outside of strings, and that number.
NEXT_NUMBER = r'\G((?:[^"0-9-]|"(?:[^"\\]|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'

ENRICHED_COLUMNS = ["line_id", "transaction_id", "date", "product", "quantity", "price", "region",
                    "total_amount", "category", "discount", "final_amount"]


def is_json_object(payload: Column) -> Column:
    """True when the whole text is exactly one JSON object (``{}`` included); never NULL.

    The text must start with a brace and be the only element when put in a list.  Only a single quote or a closing
    bracket could make other text pass, so only such lines are parsed once more, inside an object and strictly.
    """
    listed = F.json_array_length(F.concat(F.lit("["), payload, F.lit("]")))
    inner = F.from_json(F.concat(F.lit('{"v":'), payload, F.lit("}")), "v map<string,string>", {"allowSingleQuotes": "false"})
    strict = F.when(payload.rlike("['\\]]"), inner["v"].isNotNull()).otherwise(True)
    return F.coalesce(payload.rlike(r"^[ \t\r\n]*\{") & (listed == 1) & strict, F.lit(False))


def with_quoted_numbers(payload: Column) -> Column:
    """The payload with its numbers as strings if a text field holds one: reading JSON would rewrite 1.50 as 1.5."""
    return F.when(payload.rlike(NUMBER_AS_TEXT), F.regexp_replace(payload, NEXT_NUMBER, '$1"$2"')).otherwise(payload)


def _feed_fields(feed: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """The raw sale fields of every line and whether the line holds a JSON object.

    ``json_tuple`` stops at the first closing brace, so the line as a whole is checked apart.
    """
    raw = [f"_{f}" for f in SALE_FIELDS]
    fields = feed.select(*keep, "payload", F.json_tuple(with_quoted_numbers(F.col("payload")), *SALE_FIELDS).alias(*raw))
    return fields.withColumn("_object", is_json_object(F.col("payload")))


def parse_feed(feed: DataFrame) -> DataFrame:
    """Typed sale records from the lines that hold a JSON object; other lines give no row.

    Text fields keep the JSON string as is (a number keeps its JSON text).  ``quantity`` is a
    whole number or text of digits with an optional minus; ``price`` any decimal number,
    rounded half up to cents; anything else is NULL.
    """
    fields = _feed_fields(feed, ("line_id", "received_at")).where(F.col("_object"))
    quantity = F.when(F.col("_quantity").rlike(WHOLE_NUMBER), F.col("_quantity").try_cast("bigint"))
    price = F.when(F.col("_price").rlike(DECIMAL_NUMBER), F.col("_price").try_cast(PRICE))
    return fields.select(
        "line_id", "received_at",
        F.col("_transaction_id").alias("transaction_id"),
        F.col("_date").alias("date"),
        F.col("_product").alias("product"),
        quantity.alias("quantity"),
        price.alias("price"),
        F.col("_region").alias("region"),
    )


def feed_rejects(feed: DataFrame) -> DataFrame:
    """The lines that are not one JSON object, unchanged, for inspection."""
    return _feed_fields(feed, ("line_id", "source_file", "received_at")).where(~F.col("_object")) \
        .select("line_id", "source_file", "received_at", "payload")


def category_of(product: Column) -> Column:
    """Exact-match product category; NULL, other case or padding fall to Other."""
    expr = None
    for name, category in PRODUCT_CATEGORIES.items():
        expr = (F.when(product == name, category) if expr is None
                else expr.when(product == name, category))
    return expr.otherwise(OTHER_CATEGORY)


def enrich(parsed: DataFrame, keep_arrival: bool = False) -> DataFrame:
    """Type the sale date and add total, category, quantity discount and final amount.

    ``date`` is kept only when it is a real calendar date written ``yyyy-MM-dd``.
    ``discount`` is 5% of the total when at least three units are sold, else 0 (also for a
    NULL quantity); ``final_amount`` is total minus discount.  All amounts are exact.
    ``keep_arrival`` also keeps ``received_at``, which merging by transaction id needs.
    """
    date_text = F.col("date")
    sale_date = F.when(date_text.rlike(ISO_DATE), date_text.try_cast("date"))
    total = (F.col("quantity").cast("decimal(20,0)") * F.col("price")).cast(AMOUNT)
    discount = F.when(F.col("quantity") >= DISCOUNT_MIN_QUANTITY,
                      F.col("total_amount") * dec(DISCOUNT_RATE)).otherwise(dec("0"))
    return (
        parsed
        .withColumns({"date": sale_date, "total_amount": total, "category": category_of(F.col("product"))})
        .withColumn("discount", discount.cast(FINE_AMOUNT))
        .withColumn("final_amount", (F.col("total_amount") - F.col("discount")).cast(FINE_AMOUNT))
        .select(*ENRICHED_COLUMNS, *(["received_at"] if keep_arrival else []))
    )


def _revenue(amount: Column) -> Column:
    """Exact sum, rounded half up to cents once, after summing."""
    return F.round(F.sum(amount), 2).cast(AMOUNT)


def units_sold() -> Column:
    """Units sold; NULL where the sum of huge quantities no longer fits a bigint."""
    return F.sum(F.col("quantity").cast("decimal(20,0)")).try_cast("bigint")


def by_region(transactions: DataFrame) -> DataFrame:
    """Transactions, units and revenue per region text, highest revenue first."""
    return (
        transactions.groupBy("region")
        .agg(F.count(F.lit(1)).alias("num_transactions"),
             units_sold().alias("total_quantity"),
             _revenue(F.col("final_amount")).alias("total_revenue"))
        .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("region").asc_nulls_last())
    )


def by_product(transactions: DataFrame) -> DataFrame:
    """Sales, units and revenue per product and category, highest revenue first."""
    return (
        transactions.groupBy("product", "category")
        .agg(F.count(F.lit(1)).alias("num_sales"),
             units_sold().alias("total_units"),
             _revenue(F.col("final_amount")).alias("total_revenue"))
        .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("product").asc_nulls_last(),
                 F.col("category").asc_nulls_last())
    )


def latest_by_transaction(enriched_with_arrival: DataFrame) -> DataFrame:
    """Keep each transaction id's newest version: latest ``received_at``, then larger ``line_id``.

    A grouped ``max_by`` is combined map-side before the shuffle, so a transaction id sent
    very many times never gathers all its versions in one task.  Rows without an id are
    left out.  Applying the same lines again, or in another order, gives the same result.
    """
    keep = [c for c in enriched_with_arrival.columns if c != "transaction_id"]
    version = F.struct(F.col("received_at"), F.col("line_id"))
    latest = (
        enriched_with_arrival.where(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(F.max_by(F.struct(*keep), version).alias("v"))
    )
    return latest.select("transaction_id", "v.*").select(*enriched_with_arrival.columns)


def feed_from_text(spark: SparkSession, path: str) -> DataFrame:
    """The feed shape from JSON Lines files: one row per line, with its file and file time.

    ``line_id`` is unique within the read (not stable across reads); ``received_at`` is the
    file's modification time.  Lines are kept as text, so a malformed one is rejected by
    ``feed_rejects`` instead of failing the read.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("value").alias("payload"))
    return lines.select(F.monotonically_increasing_id().alias("line_id"), "source_file", "received_at", "payload")


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sales_feed", ["line_id", "source_file", "received_at", "payload"])


def run_latest_by_transaction(spark: SparkSession, folder: str) -> DataFrame:
    latest = latest_by_transaction(enrich(parse_feed(read_feed(spark, folder)), keep_arrival=True))
    return latest.select(*ENRICHED_COLUMNS)


# ---- jobs over a folder of input tables -------------------------------------------------


def run_parse(spark: SparkSession, folder: str) -> DataFrame:
    return parse_feed(read_feed(spark, folder))


def run_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return feed_rejects(read_feed(spark, folder))


def run_enrich(spark: SparkSession, folder: str) -> DataFrame:
    return enrich(parse_feed(read_feed(spark, folder)))


def run_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return by_region(run_enrich(spark, folder))


def run_by_product(spark: SparkSession, folder: str) -> DataFrame:
    return by_product(run_enrich(spark, folder))


# ---- reference SQL (DuckDB) over views named like the input tables ----------------------

PARSED_FEED_SQL = r"""
WITH o AS (SELECT line_id, received_at, TRY_CAST(payload AS JSON) AS j FROM sales_feed),
f AS (SELECT line_id, received_at,
             json_extract_string(j, '$.transaction_id') AS transaction_id,
             json_extract_string(j, '$.date') AS date,
             json_extract_string(j, '$.product') AS product,
             json_extract_string(j, '$.quantity') AS quantity,
             json_extract_string(j, '$.price') AS price,
             json_extract_string(j, '$.region') AS region
      FROM o WHERE coalesce(json_type(j) = 'OBJECT', false))
SELECT line_id, received_at, transaction_id, date, product,
       CASE WHEN regexp_full_match(quantity, '-?[0-9]+') THEN TRY_CAST(quantity AS BIGINT) END AS quantity,
       CASE WHEN regexp_full_match(price, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(price AS DECIMAL(12,2)) END AS price,
       region
FROM f
"""

FEED_REJECTS_SQL = """
SELECT line_id, source_file, received_at, payload FROM sales_feed
WHERE NOT coalesce(json_type(TRY_CAST(payload AS JSON)) = 'OBJECT', false)
"""

ENRICHED_SQL = f"""
WITH p AS ({PARSED_FEED_SQL}),
t AS (
  SELECT line_id, transaction_id,
         CASE WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN TRY_CAST(date AS DATE) END AS date,
         product, quantity, price, region,
         CAST(quantity * price AS DECIMAL(38,2)) AS total_amount,
         CASE WHEN product = 'Laptop' THEN 'Electronics'
              WHEN product IN ('Mouse', 'Keyboard') THEN 'Accessories'
              WHEN product = 'Monitor' THEN 'Peripherals' ELSE 'Other' END AS category
  FROM p)
SELECT *, CAST(CASE WHEN quantity >= 3 THEN total_amount * 0.05 ELSE 0 END AS DECIMAL(38,4)) AS discount,
       CAST(total_amount - CASE WHEN quantity >= 3 THEN total_amount * 0.05 ELSE 0 END
            AS DECIMAL(38,4)) AS final_amount
FROM t
"""

BY_REGION_SQL = f"""
SELECT region, count(*) AS num_transactions, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(round(sum(final_amount), 2) AS DECIMAL(38,2)) AS total_revenue
FROM ({ENRICHED_SQL}) GROUP BY region
"""

BY_PRODUCT_SQL = f"""
SELECT product, category, count(*) AS num_sales, CAST(sum(quantity) AS BIGINT) AS total_units,
       CAST(round(sum(final_amount), 2) AS DECIMAL(38,2)) AS total_revenue
FROM ({ENRICHED_SQL}) GROUP BY product, category
"""

LATEST_BY_TRANSACTION_SQL = f"""
SELECT line_id, transaction_id, date, product, quantity, price, region, total_amount, category,
       discount, final_amount
FROM (SELECT e.*, row_number() OVER (PARTITION BY e.transaction_id
                                     ORDER BY f.received_at DESC, e.line_id DESC) AS rn
      FROM ({ENRICHED_SQL}) e JOIN sales_feed f USING (line_id)
      WHERE e.transaction_id IS NOT NULL)
WHERE rn = 1
"""

MONTHLY_TREND_SQL = f"""
WITH m AS (SELECT CAST(date_trunc('month', date) AS DATE) AS month, category, count(*) AS transactions,
                  CAST(coalesce(round(sum(final_amount), 2), 0) AS DECIMAL(38,2)) AS revenue
           FROM ({LATEST_BY_TRANSACTION_SQL}) WHERE date IS NOT NULL GROUP BY ALL)
SELECT m.month, m.category, m.transactions, m.revenue, b.revenue AS previous_revenue,
       CASE WHEN b.revenue > 0 THEN 100 * CAST(m.revenue - b.revenue AS DOUBLE) / CAST(b.revenue AS DOUBLE) END AS change_percent,
       (SELECT CAST(sum(y.revenue) AS DECIMAL(38,2)) FROM m y
        WHERE y.category = m.category AND year(y.month) = year(m.month) AND y.month <= m.month) AS year_to_date
FROM m LEFT JOIN m b ON b.category = m.category AND b.month = CAST(m.month - INTERVAL 1 MONTH AS DATE)
"""

HISTORY_SQL = f"""
WITH e AS (SELECT e.*, f.received_at FROM ({ENRICHED_SQL}) e JOIN sales_feed f USING (line_id) WHERE e.transaction_id IS NOT NULL),
c AS (SELECT *, {{'a': date, 'b': product, 'c': quantity, 'd': price, 'e': region}} AS v FROM e),
s AS (SELECT * FROM c WINDOW w AS (PARTITION BY transaction_id ORDER BY received_at, line_id)
      QUALIFY row_number() OVER w = 1 OR v IS DISTINCT FROM lag(v) OVER w)
SELECT transaction_id, CAST(row_number() OVER w AS INTEGER) AS version, received_at AS valid_from, lead(received_at) OVER w AS valid_to,
       date, product, quantity, price, region, final_amount
FROM s WINDOW w AS (PARTITION BY transaction_id ORDER BY received_at, line_id)
"""


# ---- the whole ETL and the kept transactions table -----------------------------------------

SALES_DB = "sales_db"

REGION_VIEW_SQL = """
CREATE OR REPLACE VIEW `{db}`.sales_by_region AS
SELECT region, count(1) AS num_transactions, try_cast(sum(CAST(quantity AS decimal(20,0))) AS bigint) AS total_quantity,
       CAST(round(sum(final_amount), 2) AS decimal(38,2)) AS total_revenue
FROM `{db}`.transactions GROUP BY region
ORDER BY total_revenue DESC NULLS LAST, region ASC NULLS LAST
"""

PRODUCT_VIEW_SQL = """
CREATE OR REPLACE VIEW `{db}`.sales_by_product AS
SELECT product, category, count(1) AS num_sales, try_cast(sum(CAST(quantity AS decimal(20,0))) AS bigint) AS total_units,
       CAST(round(sum(final_amount), 2) AS decimal(38,2)) AS total_revenue
FROM `{db}`.transactions GROUP BY product, category
ORDER BY total_revenue DESC NULLS LAST, product ASC NULLS LAST, category ASC NULLS LAST
"""


def run_etl_job(spark: SparkSession, feed: DataFrame, database: str = SALES_DB) -> DataFrame:
    """Feed → validate → enrich → replace ``<db>.transactions`` → publish the two report views.

    Lines that are not a JSON object go to ``<db>.rejected_lines``, never to the table.
    Rerunning replaces the table and the views, so nothing is doubled.
    """
    from tessera.plans.warehouse import create_database, replace_table, using_database

    create_database(spark, database)
    with using_database(spark, database):
        replace_table(feed_rejects(feed), "rejected_lines")
        replace_table(enrich(parse_feed(feed)), "transactions")
        spark.sql(REGION_VIEW_SQL.format(db=database))
        spark.sql(PRODUCT_VIEW_SQL.format(db=database))
    return spark.table(f"`{database}`.transactions")


def run_etl(spark: SparkSession, folder: str) -> DataFrame:
    feed = spark.read.schema(FEED_SCHEMA).parquet(f"{folder.rstrip('/')}/sales_feed.parquet")
    return run_etl_job(spark, feed)


def monthly_trend(transactions: DataFrame) -> DataFrame:
    """Revenue per calendar month and category, compared with the month before and summed up over the year.

    The month before counts only if it is the calendar month directly before; rows without a date are left out.
    """
    months = transactions.where(F.col("date").isNotNull()).groupBy(
        F.trunc("date", "month").alias("month"), "category").agg(
        F.count("*").alias("transactions"), F.coalesce(_revenue(F.col("final_amount")), dec("0").cast(AMOUNT)).alias("revenue"))
    by_month = Window.partitionBy("category").orderBy("month")
    in_year = Window.partitionBy("category", F.year("month")).orderBy("month")
    follows = F.lag("month").over(by_month) == F.add_months("month", -1)
    before = F.col("previous_revenue")
    return (
        months.withColumn("previous_revenue", F.when(follows, F.lag("revenue").over(by_month)))
        .select("month", "category", "transactions", "revenue", "previous_revenue",
                F.when(before > 0, 100 * (F.col("revenue") - before).cast("double") / before.cast("double")).alias("change_percent"),
                F.sum("revenue").over(in_year).cast(AMOUNT).alias("year_to_date"))
    )


def merge_latest_job(spark: SparkSession, feed: DataFrame, table_path: str) -> DataFrame:
    """Merge the feed into the kept transactions table at ``table_path``, newest version wins.

    Each merge writes a new version folder from the previous version plus the feed, so the
    old version stays readable while the new one is written and a failed run leaves no
    partial state.  Merging the same lines again, or in any order, gives the same table.
    """
    from tessera.sources.versions import latest_version, next_version, write_once

    incoming = enrich(parse_feed(feed), keep_arrival=True)
    current = latest_version(spark, table_path)
    if current is None:
        merged = latest_by_transaction(incoming)
    else:
        # Only transactions the feed names are re-decided; the rest of the kept table passes
        # through an anti join against those ids and never reaches the shuffle aggregate.
        kept = spark.read.parquet(f"{table_path}/v={current}").select(*incoming.columns)
        touched = incoming.select("transaction_id").distinct()
        untouched = kept.join(touched, "transaction_id", "left_anti")
        affected = kept.join(touched, "transaction_id", "left_semi")
        merged = untouched.unionByName(latest_by_transaction(affected.unionByName(incoming)))
    target = f"{table_path}/v={next_version(spark, table_path)}"
    write_once(merged, target)
    return spark.read.parquet(target).select(*ENRICHED_COLUMNS)


def run_merge_latest(spark: SparkSession, folder: str) -> DataFrame:
    return merge_latest_job(spark, read_feed(spark, folder), f"{run_folder(spark, 'transactions')}/kept")


def run_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_trend(latest_by_transaction(enrich(parse_feed(read_feed(spark, folder)), keep_arrival=True)))


def history(lines: DataFrame, work_folder: str) -> DataFrame:
    """Every version of each transaction with the time it was valid, from enriched lines with their arrival.

    A line starts a version if it differs from the transaction's line before it; a return to earlier values is a
    new version.  The newest version has no ``valid_to``.
    """
    key, order = ["transaction_id"], ["received_at", "line_id"]
    values = F.struct("date", "product", "quantity", "price", "region")
    lines = lines.withColumn("day", utc_day(F.col("received_at")))
    starts = with_neighbour(lines, key, "day", order, values, "before").where(~F.col("before").eqNullSafe(values)).drop("before")
    starts = write_table(starts, f"{work_folder}/starts")
    numbered = with_position(starts, key, "day", order, "version")
    ended = with_neighbour(numbered, key, "day", order, F.struct("received_at"), "next", following=True)
    return ended.select("transaction_id", F.col("version").cast("int").alias("version"), F.col("received_at").alias("valid_from"),
                        F.col("next.received_at").alias("valid_to"), "date", "product", "quantity", "price", "region", "final_amount")


def history_job(spark: SparkSession, feed: DataFrame, table_path: str) -> DataFrame:
    """Add a feed to the lines kept at ``table_path`` and write the history of all of them anew.

    Lines are kept by ``line_id``, since a late line can split a version.  Feeding lines again, or in any order,
    gives the same history.
    """
    from tessera.sources.versions import latest_version, next_version, write_once

    lines = enrich(parse_feed(feed), keep_arrival=True).where("transaction_id is not null")
    current = latest_version(spark, f"{table_path}/lines")
    if current is not None:
        kept = spark.read.parquet(f"{table_path}/lines/v={current}").select(*lines.columns)
        lines = kept.unionByName(lines.join(kept.select("line_id"), "line_id", "left_anti"))
    version = next_version(spark, f"{table_path}/lines")
    write_once(lines, f"{table_path}/lines/v={version}")
    lines = spark.read.parquet(f"{table_path}/lines/v={version}")
    target = f"{table_path}/history/v={version}"
    write_once(history(lines, run_folder(spark, "sales-history")), target)
    return spark.read.parquet(target)


def run_history(spark: SparkSession, folder: str) -> DataFrame:
    return history_job(spark, read_feed(spark, folder), f"{run_folder(spark, 'sales-history')}/kept")
