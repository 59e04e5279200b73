"""The raw weather archive as one climate record for each station and year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidepool.functions import weather as W
from tidepool.functions.fixed_width import digits
from tidepool.plans.weather import station_lines, weather_lines
from tidepool.session import work_path
from tidepool.sources.steps import StepStore
from tidepool.sources.tables import table_path


def has_year() -> Column:
    return digits(F.substring("line", 16, 4), 4)


def decoded_readings(lines: DataFrame) -> DataFrame:
    """station, year, temperature, valid and missing of each different line whose year has four digits.

    Repeated lines are found by a digest, so long lines never cross the network.
    """
    line = F.col("line")
    fields = lines.where(has_year()).select(
        F.unhex(F.substring(F.sha2(line, 256), 1, 32)).alias("_line"), W.station_id(line).alias("station"), W.year(line).alias("year"),
        F.when(W.is_valid(line), W.signed_int(W.temperature_text(line))).alias("temperature"),
        (W.is_missing(line) & (F.length(line) >= 93)).alias("missing"))
    return fields.where(F.col("temperature").isNotNull() | F.col("missing")).dropDuplicates(["_line"]).drop("_line")


def yearly_climate(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """One row for each station and year with a valid reading; a station without a name is named by its id."""
    t = F.col("temperature")
    years = readings.groupBy("station", "year").agg(
        F.count(t).alias("readings"), F.max(t).alias("max_temperature"), F.min(t).alias("min_temperature"), F.avg(t).alias("mean_temperature"),
        F.sum(F.col("missing").cast("long")).alias("missing")).where(F.col("readings") > 0)
    names = stations.where(F.col("name") != "").groupBy("station").agg(F.min("name").alias("name"))
    return years.join(names, "station", "left").select(
        "station", "year", F.coalesce("name", "station").alias("name"), "readings", "max_temperature", "min_temperature", "mean_temperature", "missing")


def station_climate_report(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Yearly readings, extremes, mean and missing readings of every station, with its name.

    Under ``output`` lie the stored steps: ``bad_lines`` (lines without a year), ``readings`` and ``report``.  Run again
    with the same ``output``, the job computes only steps whose input files have changed since.
    """
    steps = StepStore(spark, output or work_path(spark, "station_climate"))
    archive, stations = table_path(data_dir, "weather_lines"), table_path(data_dir, "station_lines")
    steps.step("bad_lines", [archive], lambda: weather_lines(spark, data_dir, with_source=True).where(~has_year()), version=1)
    readings = steps.step("readings", [archive], lambda: decoded_readings(weather_lines(spark, data_dir)), version=1)
    return steps.step("report", [archive, stations], lambda: yearly_climate(readings, W.decode_stations(station_lines(spark, data_dir))), version=1)


#: Equivalent of ``station_climate_report``.
STATION_CLIMATE_REPORT_SQL = r"""
WITH l AS (
    SELECT substr(line, 5, 6) || '-' || substr(line, 11, 5) AS station, substr(line, 16, 4)::INT AS year, substr(line, 88, 5) AS t, substr(line, 93, 1) AS q
    FROM (SELECT DISTINCT line FROM weather_lines) WHERE regexp_full_match(substr(line, 16, 4), '[0-9]{4}') AND length(line) >= 93),
r AS (
    SELECT station, year, t = '+9999' AS missing,
           CASE WHEN regexp_full_match(t, '[+-][0-9]{4}') AND t <> '+9999' AND q IN ('0', '1', '4', '5', '9') THEN t::INT END AS v FROM l),
n AS (
    SELECT substr(line, 1, 6) || '-' || substr(line, 8, 5) AS station, min(trim(substr(line, 14, 29))) AS name FROM station_lines
    WHERE length(line) >= 42 AND regexp_full_match(substr(line, 1, 6) || substr(line, 8, 5), '[0-9]{11}') AND trim(substr(line, 14, 29)) <> '' GROUP BY 1)
SELECT r.station, year, coalesce(any_value(name), r.station) AS name, count(v) AS readings, max(v) AS max_temperature, min(v) AS min_temperature,
       avg(v) AS mean_temperature, count(*) FILTER (missing) AS missing
FROM r LEFT JOIN n USING (station) GROUP BY r.station, year HAVING count(v) > 0
"""
