"""Sensor readings stored as a wide-column table: a location family and a measures family.

Each reading puts its non-NULL text fields into cells of the sensor's row; the newest reading
(by measured time, then reading id) wins per cell whatever order readings arrive in.  The
winner per cell is a grouped ``max_by``, combined map-side, so the few sensors that report
far more than the rest are reduced in every task before the shuffle.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.timefmt import utc_day, utc_text
from tessera.operators.cells import row_cells
from tessera.operators.medians import middle_sums
from tessera.session import run_folder
from tessera.sources.tables import read_table, write_table
from tessera.sources.versions import latest_version, next_version, write_once

READING_COLUMNS = ["reading_id", "sensor_id", "city", "building", "room", "temperature", "humidity",
                   "measured_at"]
# The reading field that each cell stores.
CELL_FIELDS = {"location:city": "city", "location:building": "building", "location:room": "room",
               "measures:temperature": "temperature", "measures:humidity": "humidity"}
SENSOR_CELL_COLUMNS = ["sensor_id", "family", "qualifier", "value"]
NUMBER_WITH_DOT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
ABSOLUTE_ZERO = -273.15
SHORT_NUMBER = r"^[+-]?[0-9]{1,6}(\.[0-9]{1,6})?\z"
MILLION = 1_000_000
#: A reading is an outlier beyond so many times its sensor's usual spread.
OUTLIER_SPREADS = 5
DEFAULT_SENSOR = "cap-0001"
DEFAULT_CITY = "Rimi"


def read_readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sensor_readings", READING_COLUMNS)


def reading_cells(readings: DataFrame) -> DataFrame:
    """The cells each reading puts, with the reading's version; NULL fields put nothing."""
    columns = CELL_FIELDS | {"measures:timestamp": utc_text(F.col("measured_at"))}
    return row_cells(readings, columns, ["sensor_id", "measured_at", "reading_id"])


def newest_cells(cells_with_version: DataFrame) -> DataFrame:
    """Per sensor cell, the newest put (measured time, then reading id), with its version."""
    version = F.struct(F.col("measured_at"), F.col("reading_id"))
    return (
        cells_with_version.groupBy("sensor_id", "family", "qualifier")
        .agg(F.max_by(F.struct("value", "measured_at", "reading_id"), version).alias("put"))
        .select("sensor_id", "family", "qualifier", "put.*")
    )


def load(readings: DataFrame) -> DataFrame:
    """The sensors cell table: one row per sensor and cell with its current value."""
    return newest_cells(reading_cells(readings)).select(*SENSOR_CELL_COLUMNS)


def load_job(spark: SparkSession, readings: DataFrame, table_path: str) -> DataFrame:
    """Put readings into the cell table kept at ``table_path`` and return its current cells.

    Each load writes a new version.  Cells keep the time of their reading, so readings that are loaded late or
    again never replace newer ones.
    """
    cells = newest_cells(reading_cells(readings))
    current = latest_version(spark, table_path)
    if current is not None:
        cells = newest_cells(spark.read.parquet(f"{table_path}/v={current}").unionByName(cells))
    target = f"{table_path}/v={next_version(spark, table_path)}"
    write_once(cells, target)
    return spark.read.parquet(target).select(*SENSOR_CELL_COLUMNS)


def usable_temperature(text: Column) -> Column:
    """The temperature as a double; NULL unless the text is a number no lower than absolute zero."""
    value = F.when(text.rlike(NUMBER_WITH_DOT), text.try_cast("double"))
    return F.when(value >= ABSOLUTE_ZERO, value)


def daily_temperatures(readings: DataFrame) -> DataFrame:
    """Per sensor and UTC day of measurement: readings, unusable ones, and the range and mean of the usable ones.

    Readings that differ only in id and arrival were sent again and count once.
    """
    sent = readings.select("sensor_id", "city", "building", "room", "temperature", "humidity", "measured_at").distinct()
    days = sent.select("sensor_id", utc_day(F.col("measured_at")).alias("day"), usable_temperature(F.col("temperature")).alias("t"))
    return days.groupBy("sensor_id", "day").agg(
        F.count("*").alias("readings"), F.count_if(F.col("t").isNull()).alias("unusable"),
        F.min("t").alias("min_temperature"), F.max("t").alias("max_temperature"), F.avg("t").alias("avg_temperature"))


def measurements(cells: DataFrame, sensor_id: str = DEFAULT_SENSOR) -> DataFrame:
    return cells.where((F.col("sensor_id") == sensor_id) & (F.col("family") == "measures")) \
        .select("qualifier", "value")


def sensor_rows(cells: DataFrame) -> DataFrame:
    """One row per sensor with each of its cells as a column (NULL when absent)."""
    def cell(family: str, qualifier: str):
        return F.max(F.when((F.col("family") == family) & (F.col("qualifier") == qualifier), F.col("value")))

    return cells.groupBy("sensor_id").agg(
        cell("location", "city").alias("city"),
        cell("location", "building").alias("building"),
        cell("location", "room").alias("room"),
        cell("measures", "temperature").alias("temperature"),
        cell("measures", "humidity").alias("humidity"),
        cell("measures", "timestamp").alias("measured"),
    )


def in_city(cells: DataFrame, city: str = DEFAULT_CITY) -> DataFrame:
    """Sensors whose current location:city cell equals ``city`` exactly."""
    return sensor_rows(cells).where(F.col("city") == city)


def _temperature_number(value):
    """Temperature text as an exact decimal, NULL unless it is a number with a dot decimal point."""
    return F.when(value.rlike(NUMBER_WITH_DOT), value.try_cast("decimal(28,8)"))


def _mean(number):
    """Mean from an exact decimal sum, so the result does not depend on row order."""
    return (F.sum(number).cast("double") / F.count(number)).alias("avg_temperature")


def average_temperature(cells: DataFrame) -> DataFrame:
    temps = cells.where((F.col("family") == "measures") & (F.col("qualifier") == "temperature"))
    return temps.agg(_mean(_temperature_number(F.col("value"))))


def city_averages(cells: DataFrame) -> DataFrame:
    """Per current city: sensors there and the mean of their counting temperatures."""
    rows = sensor_rows(cells).where(F.col("city").isNotNull())
    return rows.groupBy("city").agg(F.count(F.lit(1)).alias("sensors"),
                                    _mean(_temperature_number(F.col("temperature"))))


def mark_outliers(readings: DataFrame, output_folder: str, spreads: int | Decimal = OUTLIER_SPREADS) -> DataFrame:
    """Write the readable temperatures with a column ``outlier``, in a folder for each of its values, and return them.

    ``usual`` is the sensor's median temperature.  An outlier differs from it by more than ``spreads`` times
    the median difference, compared exactly in whole millionths.  A reading sent again counts once, with its smallest
    id; text that is not a short decimal number takes no part.
    """
    same = [c for c in READING_COLUMNS if c != "reading_id"]
    readable = write_table(
        readings.where(F.col("temperature").rlike(SHORT_NUMBER)).groupBy(*same).agg(F.min("reading_id").alias("reading_id"))
        .select("reading_id", "sensor_id", "measured_at", "temperature",
                (F.col("temperature").cast("decimal(12,6)") * MILLION).cast("bigint").alias("millionths")),
        f"{output_folder}/readable")
    # Twice the median, and twice each difference from it, are whole numbers.
    twice = readable.join(middle_sums(readable, ["sensor_id"], "millionths", "usual"), "sensor_id") \
        .withColumn("difference", F.abs(2 * F.col("millionths") - F.col("usual")))
    twice = write_table(twice, f"{output_folder}/differences")
    marked = twice.join(middle_sums(twice, ["sensor_id"], "difference", "spread"), "sensor_id").select(
        "reading_id", "sensor_id", "measured_at", "temperature", (F.col("usual") / (2 * MILLION)).alias("usual"),
        (2 * F.col("difference") > F.lit(spreads) * F.col("spread")).alias("outlier"))
    marked.write.partitionBy("outlier").parquet(f"{output_folder}/marked")
    return readings.sparkSession.read.schema(marked.schema).parquet(f"{output_folder}/marked")


# ---- jobs over a folder of input tables -------------------------------------------------


def run_load(spark, folder):
    return load_job(spark, read_readings(spark, folder), f"{run_folder(spark, 'sensors')}/cells")


def run_measurements(spark, folder):
    return measurements(load(read_readings(spark, folder)))


def run_in_city(spark, folder):
    return in_city(load(read_readings(spark, folder)))


def run_average_temperature(spark, folder):
    return average_temperature(load(read_readings(spark, folder)))


def run_city_averages(spark, folder):
    return city_averages(load(read_readings(spark, folder)))


def run_daily_temperatures(spark, folder):
    return write_table(daily_temperatures(read_readings(spark, folder)), f"{run_folder(spark, 'sensors')}/daily")


def run_outliers(spark, folder):
    return mark_outliers(read_readings(spark, folder), run_folder(spark, "outliers")).where("outlier").drop("outlier")


# ---- reference SQL (DuckDB) ---------------------------------------------------------------

LOAD_SQL = """
WITH c AS (
  SELECT sensor_id, measured_at, reading_id, 'location' AS family, 'city' AS qualifier, city AS value FROM sensor_readings
  UNION ALL SELECT sensor_id, measured_at, reading_id, 'location', 'building', building FROM sensor_readings
  UNION ALL SELECT sensor_id, measured_at, reading_id, 'location', 'room', room FROM sensor_readings
  UNION ALL SELECT sensor_id, measured_at, reading_id, 'measures', 'temperature', temperature FROM sensor_readings
  UNION ALL SELECT sensor_id, measured_at, reading_id, 'measures', 'humidity', humidity FROM sensor_readings
  UNION ALL SELECT sensor_id, measured_at, reading_id, 'measures', 'timestamp',
                   strftime(measured_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') FROM sensor_readings)
SELECT sensor_id, family, qualifier, arg_max(value, (measured_at, reading_id)) AS value
FROM c WHERE value IS NOT NULL GROUP BY ALL
"""

MEASUREMENTS_SQL = f"""
SELECT qualifier, value FROM ({LOAD_SQL}) WHERE sensor_id = 'cap-0001' AND family = 'measures'
"""

_ROWS_SQL = f"""
SELECT sensor_id,
  max(CASE WHEN family = 'location' AND qualifier = 'city' THEN value END) AS city,
  max(CASE WHEN family = 'location' AND qualifier = 'building' THEN value END) AS building,
  max(CASE WHEN family = 'location' AND qualifier = 'room' THEN value END) AS room,
  max(CASE WHEN family = 'measures' AND qualifier = 'temperature' THEN value END) AS temperature,
  max(CASE WHEN family = 'measures' AND qualifier = 'humidity' THEN value END) AS humidity,
  max(CASE WHEN family = 'measures' AND qualifier = 'timestamp' THEN value END) AS measured
FROM ({LOAD_SQL}) GROUP BY sensor_id
"""

IN_CITY_SQL = f"SELECT * FROM ({_ROWS_SQL}) WHERE city = 'Rimi'"

_NUM = "CASE WHEN regexp_full_match({v}, '[+-]?[0-9]+(\\.[0-9]+)?') THEN CAST({v} AS DECIMAL(38,18)) END"

AVG_TEMPERATURE_SQL = f"""
SELECT CAST(sum({_NUM.format(v='value')}) AS DOUBLE) / count({_NUM.format(v='value')}) AS avg_temperature
FROM ({LOAD_SQL}) WHERE family = 'measures' AND qualifier = 'temperature'
"""

CITY_AVG_SQL = f"""
SELECT city, count(*) AS sensors,
       CAST(sum({_NUM.format(v='temperature')}) AS DOUBLE) / count({_NUM.format(v='temperature')}) AS avg_temperature
FROM ({_ROWS_SQL}) WHERE city IS NOT NULL GROUP BY city
"""

DAILY_SQL = """
WITH sent AS (SELECT DISTINCT sensor_id, city, building, room, temperature, humidity, measured_at FROM sensor_readings),
t AS (SELECT sensor_id, CAST(measured_at AT TIME ZONE 'UTC' AS DATE) AS day,
             CASE WHEN regexp_full_match(temperature, '[+-]?[0-9]+(\\.[0-9]+)?') THEN CAST(temperature AS DOUBLE) END AS v FROM sent),
u AS (SELECT sensor_id, day, CASE WHEN v >= -273.15 THEN v END AS t FROM t)
SELECT sensor_id, day, count(*) AS readings, count(*) - count(t) AS unusable, min(t) AS min_temperature,
       max(t) AS max_temperature, avg(t) AS avg_temperature
FROM u GROUP BY ALL
"""

OUTLIERS_SQL = """
WITH r AS (SELECT min(reading_id) AS reading_id, sensor_id, measured_at, temperature, CAST(temperature AS DECIMAL(18,6)) AS t
           FROM sensor_readings WHERE regexp_full_match(temperature, '[+-]?[0-9]{1,6}(\\.[0-9]{1,6})?')
           GROUP BY sensor_id, city, building, room, temperature, humidity, measured_at),
o AS (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY t) AS i, count(*) OVER (PARTITION BY sensor_id) AS n FROM r),
u AS (SELECT sensor_id, sum(CASE WHEN i = (n + 1) // 2 THEN t ELSE 0 END + CASE WHEN i = n // 2 + 1 THEN t ELSE 0 END) AS twice
      FROM o GROUP BY sensor_id),
d AS (SELECT r.*, twice, abs(2 * t - twice) AS d FROM r JOIN u USING (sensor_id)),
p AS (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY d) AS i, count(*) OVER (PARTITION BY sensor_id) AS n FROM d),
s AS (SELECT sensor_id, sum(CASE WHEN i = (n + 1) // 2 THEN d ELSE 0 END + CASE WHEN i = n // 2 + 1 THEN d ELSE 0 END) AS spread
      FROM p GROUP BY sensor_id)
SELECT reading_id, sensor_id, measured_at, temperature, CAST(twice AS DOUBLE) / 2 AS usual
FROM d JOIN s USING (sensor_id) WHERE 2 * d > 5 * spread
"""
