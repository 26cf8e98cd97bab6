"""Typed tables from wide-column ones: the product catalogue and the students' report cards.

Every product and student with a live cell gets a row.  Values that can't be read give NULL, never an
error, and those of the catalogue are also written apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.binary import utf8_or_null
from tessera.functions.money import PRICE, dec
from tessera.operators.cells import fields_of_rows
from tessera.plans.cells import LIVE_SQL, live_cells
from tessera.session import run_folder
from tessera.sources.tables import write_table

PRODUCT_FIELDS = {"name": "info:name", "category": "info:category", "description": "info:description",
                  "price": "pricing:price", "discount": "pricing:discount", "currency": "pricing:currency"}
STUDENT_FIELDS = {"last_name": "info:last_name", "first_name": "info:first_name", "course": "info:course"}
PRICE_TEXT = r"^[0-9]{1,10}(\.[0-9]{1,2})?\z"
DISCOUNT_TEXT = r"^[0-9]{1,3}%\z"
GRADE_TEXT = r"^[0-9]{1,3}\z"


def _read_if(text: Column, pattern: str, value: Column) -> Column:
    return F.when(text.rlike(pattern), value)


def product_values(cells: DataFrame) -> DataFrame:
    """One row per product: its fields as text and bytes, and the typed ``price`` and ``discount``."""
    raw = fields_of_rows(cells, {f"{c}_bytes": name for c, name in PRODUCT_FIELDS.items()})
    text = raw.select("row_key", "price_bytes", "discount_bytes", *[utf8_or_null(F.col(f"{c}_bytes")).alias(c) for c in PRODUCT_FIELDS])
    percent = F.rtrim("discount", F.lit("%")).try_cast("int")
    return text.withColumns({
        "price": _read_if(F.col("price"), PRICE_TEXT, F.col("price").try_cast(PRICE)),
        "discount": F.when(percent <= 100, _read_if(F.col("discount"), DISCOUNT_TEXT, percent))})


def catalogue(products: DataFrame) -> DataFrame:
    """The typed catalogue; ``net_price`` is the price less the discount, rounded half up to cents."""
    left = (100 - F.coalesce("discount", F.lit(0))).cast("decimal(3,0)")
    return products.select("row_key", "name", "category", "description", "price", "discount", "currency",
                           F.round(F.col("price") * left * dec("0.01"), 2).cast(PRICE).alias("net_price"))


def unreadable_values(products: DataFrame) -> DataFrame:
    """Prices and discounts that are there but can't be read: row_key, column, value."""
    pairs = [F.struct(F.lit(PRODUCT_FIELDS[c]).alias("column"), F.when(F.col(c).isNull(), F.col(f"{c}_bytes")).alias("value"))
             for c in ("price", "discount")]
    return products.select("row_key", F.inline(F.array(*pairs))).where(F.col("value").isNotNull())


def report_cards(cells: DataFrame) -> DataFrame:
    """Each student's mean grade and rank within the course.

    Ranks come from the number of students per course and mean, so no course is sorted in one task.
    """
    text = utf8_or_null(F.col("value"))
    grade = F.when(F.col("family") == "grades", _read_if(text, GRADE_TEXT, text.try_cast("int")))
    marks = cells.groupBy("row_key").agg(F.count(grade).cast("int").alias("grades"), (F.sum(grade) / F.count(grade)).alias("mean_grade"))
    names = fields_of_rows(cells, STUDENT_FIELDS)
    students = names.join(marks, "row_key").withColumns({c: utf8_or_null(F.col(c)) for c in STUDENT_FIELDS})
    group = F.coalesce(F.concat(F.lit("="), F.col("course")), F.lit("-"))
    students = students.withColumn("group", group)
    levels = students.where(F.col("mean_grade").isNotNull()).groupBy("group", "mean_grade").agg(F.count("*").alias("n"))
    better = Window.partitionBy("group").orderBy(F.desc("mean_grade")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = levels.select("group", "mean_grade", (F.coalesce(F.sum("n").over(better), F.lit(0)) + 1).cast("int").alias("course_rank"))
    return students.join(ranks, ["group", "mean_grade"], "left").select(
        "row_key", *STUDENT_FIELDS, "grades", "mean_grade", "course_rank")


def catalogue_job(cells: DataFrame, output_folder: str) -> DataFrame:
    """Write the catalogue and, apart, the values that can't be read; return the catalogue."""
    products = write_table(product_values(cells), f"{output_folder}/values")
    write_table(unreadable_values(products), f"{output_folder}/unreadable")
    return write_table(catalogue(products), f"{output_folder}/catalogue")


# ---- jobs over a folder of input tables -------------------------------------------------


def run_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    return catalogue_job(live_cells(spark, folder).where("table_name = 'products'"), run_folder(spark, "catalogue"))


def run_report_cards(spark: SparkSession, folder: str) -> DataFrame:
    return report_cards(live_cells(spark, folder).where("table_name = 'students'"))


# ---- reference SQL (DuckDB) ---------------------------------------------------------------

_CELLS = f"SELECT table_name, row_key, family, family || ':' || qualifier AS name, try(decode(value)) AS text FROM ({LIVE_SQL}) l"

CATALOGUE_SQL = f"""
WITH p AS (
  SELECT row_key, max(CASE WHEN name = 'info:name' THEN text END) AS name,
         max(CASE WHEN name = 'info:category' THEN text END) AS category,
         max(CASE WHEN name = 'info:description' THEN text END) AS description,
         max(CASE WHEN name = 'pricing:price' AND regexp_full_match(text, '[0-9]{{1,10}}(\\.[0-9]{{1,2}})?')
             THEN CAST(text AS DECIMAL(12,2)) END) AS price,
         max(CASE WHEN name = 'pricing:discount' AND regexp_full_match(text, '0{{0,2}}[0-9]%|0?[0-9]{{2}}%|100%')
             THEN CAST(rtrim(text, '%') AS INTEGER) END) AS discount,
         max(CASE WHEN name = 'pricing:currency' THEN text END) AS currency
  FROM ({_CELLS}) c WHERE table_name = 'products' GROUP BY row_key)
SELECT *, CAST(round(price * (100 - coalesce(discount, 0)) * CAST(0.01 AS DECIMAL(3,2)), 2) AS DECIMAL(12,2)) AS net_price FROM p
"""

REPORT_CARDS_SQL = f"""
WITH g AS (
  SELECT row_key, max(CASE WHEN name = 'info:last_name' THEN text END) AS last_name,
         max(CASE WHEN name = 'info:first_name' THEN text END) AS first_name,
         max(CASE WHEN name = 'info:course' THEN text END) AS course,
         CAST(count(CASE WHEN family = 'grades' AND regexp_full_match(text, '[0-9]{{1,3}}') THEN 1 END) AS INTEGER) AS grades,
         avg(CASE WHEN family = 'grades' AND regexp_full_match(text, '[0-9]{{1,3}}') THEN CAST(text AS INTEGER) END) AS mean_grade
  FROM ({_CELLS}) c WHERE table_name = 'students' GROUP BY row_key)
SELECT *, CASE WHEN mean_grade IS NOT NULL THEN CAST(
         rank() OVER (PARTITION BY course ORDER BY mean_grade DESC NULLS LAST) AS INTEGER) END AS course_rank FROM g
"""
