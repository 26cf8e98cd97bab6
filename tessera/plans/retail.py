"""Retail analysis over store sales lines (sale_date, product, category, quantity, unit_price, city).

A line's revenue is quantity x unit_price, exact, no discount; returns (negative quantities)
reduce it.  Text is compared exactly.  All answers are hash aggregates combined map-side, so
the skewed products and cities are pre-summed in every task; the rankings fuse sort and
limit into a top-k that never sorts the whole input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.money import AMOUNT
from tessera.sources.files import read_csv
from tessera.session import run_folder
from tessera.sources.tables import read_table, write_table

RETAIL_SCHEMA = ("sale_date date, product string, category string, quantity int, "
                 "unit_price decimal(12,2), city string")
RETAIL_COLUMNS = ["sale_date", "product", "category", "quantity", "unit_price", "city"]
TOP_PRODUCTS = 5
PREVIEW_ROWS = 10


def read_sales(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "retail_sales", RETAIL_COLUMNS)


def load_csv(spark: SparkSession, path: str) -> DataFrame:
    """Store-sales CSV with a header, under the declared types."""
    return read_csv(spark, path, RETAIL_SCHEMA)


def _line_revenue(sales: DataFrame) -> DataFrame:
    return sales.withColumn("revenue", F.col("quantity").cast("decimal(10,0)") * F.col("unit_price"))


def total_revenue(sales: DataFrame) -> DataFrame:
    return _line_revenue(sales).agg(F.sum("revenue").cast(AMOUNT).alias("revenue"))


def top_products(sales: DataFrame, k: int = TOP_PRODUCTS) -> DataFrame:
    """Best-selling products by units (returns subtract), most units first."""
    return (
        sales.where(F.col("product").isNotNull())
        .groupBy("product").agg(F.sum("quantity").alias("total_units"))
        .orderBy(F.col("total_units").desc_nulls_last(), F.col("product").asc())
        .limit(k)
    )


def revenue_by(sales: DataFrame, keys: tuple[str, ...] = ("category", "city")) -> DataFrame:
    """Revenue per distinct combination of ``keys`` (NULL is a value of its own)."""
    return _line_revenue(sales).groupBy(*keys).agg(F.sum("revenue").cast(AMOUNT).alias("revenue"))


def best_city(sales: DataFrame) -> DataFrame:
    """The city with the greatest revenue (smallest name on a tie); no row if none has any."""
    return (
        revenue_by(sales.where(F.col("city").isNotNull()), ("city",))
        .where(F.col("revenue").isNotNull())
        .orderBy(F.col("revenue").desc(), F.col("city").asc())
        .limit(1)
    )


def most_frequent(sales: DataFrame, key: str, value: str) -> DataFrame:
    """The most frequent non-NULL ``value`` of each ``key``, the smallest by code point on a tie.

    Values are counted before they are compared, so a key that holds a third of all rows meets as a few counts.
    """
    counts = sales.where(F.col(key).isNotNull() & F.col(value).isNotNull()).groupBy(key, value).agg(F.count("*").alias("n"))
    return counts.groupBy(key).agg(F.min(F.struct((-F.col("n")).alias("n"), F.col(value).alias("value"))).alias("best")) \
        .select(key, F.col("best.value").alias(f"{value}_of_{key}"))


def clean(sales: DataFrame) -> DataFrame:
    """Every sale line, with one spelling for each city and one category for each product.

    Cities that differ only in case or in spaces at the ends are one city.  Cleaning clean rows changes nothing.
    """
    trimmed = sales.withColumn("city", F.trim("city")).withColumn("place", F.lower("city"))
    return (trimmed.join(most_frequent(trimmed, "place", "city"), "place", "left")
            .join(most_frequent(sales, "product", "category"), "product", "left")
            .withColumn("city", F.col("city_of_place"))
            .withColumn("category", F.coalesce("category_of_product", "category")).select(*RETAIL_COLUMNS))


def schema_rows(spark: SparkSession, sales: DataFrame) -> DataFrame:
    """Column names and types in table order, as ``DESCRIBE`` reports them."""
    described = spark.sql("DESCRIBE QUERY SELECT * FROM {sales}", sales=sales)
    return described.select("col_name", "data_type")


def preview(sales: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """Up to n input rows; reading stops once they are found."""
    return sales.limit(n)


def run_load_job(spark: SparkSession, csv_path: str, output_folder: str) -> DataFrame:
    """The whole retail job: load the CSV, show schema and ten rows, write the four answers.

    The CSV is parsed once into Parquet; the answers read the Parquet copy.  Returns the
    loaded rows.  ``output_folder`` must not hold an earlier run's output.
    """
    loaded_path = f"{output_folder}/sales"
    load_csv(spark, csv_path).write.parquet(loaded_path)
    sales = spark.read.parquet(loaded_path)
    sales.printSchema()
    preview(sales).show(PREVIEW_ROWS, truncate=False)
    answers = {
        "revenue": total_revenue(sales),
        "top_products": top_products(sales),
        "revenue_by_category_city": revenue_by(sales),
        "best_city": best_city(sales),
    }
    for name, df in answers.items():
        df.write.parquet(f"{output_folder}/{name}")
    return sales


# ---- jobs over a folder of input tables -------------------------------------------------


def run_clean(spark, folder):
    return write_table(clean(read_sales(spark, folder)), f"{run_folder(spark, 'retail')}/cleaned")


def run_total_revenue(spark, folder):
    return total_revenue(read_sales(spark, folder))


def run_top_products(spark, folder):
    return top_products(read_sales(spark, folder))


def run_revenue_by_category_city(spark, folder):
    return revenue_by(read_sales(spark, folder))


def run_best_city(spark, folder):
    return best_city(read_sales(spark, folder))


def run_schema(spark, folder):
    return schema_rows(spark, read_sales(spark, folder))


def run_preview(spark, folder):
    return preview(read_sales(spark, folder))


# ---- reference SQL (DuckDB) ---------------------------------------------------------------

TOTAL_REVENUE_SQL = "SELECT CAST(sum(quantity * unit_price) AS DECIMAL(38,2)) AS revenue FROM retail_sales"
TOP_PRODUCTS_SQL = """
SELECT product, CAST(sum(quantity) AS BIGINT) AS total_units FROM retail_sales
WHERE product IS NOT NULL GROUP BY product
ORDER BY total_units DESC NULLS LAST, product ASC LIMIT 5
"""
REVENUE_BY_CATEGORY_CITY_SQL = """
SELECT category, city, CAST(sum(quantity * unit_price) AS DECIMAL(38,2)) AS revenue
FROM retail_sales GROUP BY category, city
"""
BEST_CITY_SQL = """
SELECT city, CAST(sum(quantity * unit_price) AS DECIMAL(38,2)) AS revenue FROM retail_sales
WHERE city IS NOT NULL GROUP BY city HAVING sum(quantity * unit_price) IS NOT NULL
ORDER BY revenue DESC, city ASC LIMIT 1
"""
SCHEMA_SQL = """
SELECT * FROM (VALUES ('sale_date', 'date'), ('product', 'string'), ('category', 'string'),
                      ('quantity', 'int'), ('unit_price', 'decimal(12,2)'), ('city', 'string'))
  AS t(col_name, data_type)
"""
CLEAN_SQL = """
WITH trimmed AS (SELECT * REPLACE (trim(city, ' ') AS city) FROM retail_sales),
places AS (SELECT lower(city) AS place, city, count(*) AS n FROM trimmed WHERE city IS NOT NULL GROUP BY ALL),
cities AS (SELECT place, city FROM places
           QUALIFY row_number() OVER (PARTITION BY place ORDER BY n DESC, city) = 1),
kinds AS (SELECT product, category, count(*) AS n FROM retail_sales
          WHERE product IS NOT NULL AND category IS NOT NULL GROUP BY ALL),
categories AS (SELECT product, category FROM kinds
               QUALIFY row_number() OVER (PARTITION BY product ORDER BY n DESC, category) = 1)
SELECT t.sale_date, t.product, coalesce(k.category, t.category) AS category, t.quantity, t.unit_price, c.city
FROM trimmed t LEFT JOIN cities c ON lower(t.city) = c.place LEFT JOIN categories k ON t.product = k.product
"""
