"""Weather archive jobs: decoding raw observation lines and summarising valid readings.

Every job reads the ``weather_lines`` table (``source_file, line``) and, where needed, the
fixed-width ``station_lines`` list or the monthly ``climate_lines`` files.  Decoding is done
with column expressions, so each job is one Catalyst plan whose only shuffle is the final
aggregation (with map-side partial aggregation), and only the ``line`` column is scanned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidepool.functions import weather as W
from tidepool.operators.counters import count_when, observe_counters
from tidepool.operators.joins import join_bounded
from tidepool.operators.ranking import top_n_per_group
from tidepool.operators.writers import write_partitioned
from tidepool.session import ensure_utc, work_path
from tidepool.sources.sinks import files_with_key, key_ranges
from tidepool.sources.steps import StepStore
from tidepool.sources.tables import read_table, table_path


def weather_lines(spark: SparkSession, data_dir: str, with_source: bool = False) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, data_dir, "weather_lines", ["source_file", "line"] if with_source else ["line"])


def station_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "station_lines", ["line"], spread=False)


# ---- yearly maximum --------------------------------------------------------------------------

def yearly_max(lines: DataFrame) -> tuple[DataFrame, object]:
    """Highest valid temperature per year, plus side counters of malformed and missing lines."""
    line = F.col("line")
    counted, obs = observe_counters(lines, "weather_line_counters",
                                    malformed=~W.is_well_formed(line),
                                    missing=W.is_well_formed(line) & W.is_missing(line))
    result = (counted.where(W.is_valid(line))
              .groupBy(W.year(line).alias("year"))
              .agg(F.max(W.signed_int(W.temperature_text(line))).alias("max_temperature")))
    return result, obs


def write_year_value_text(df: DataFrame, path: str, key: str = "year", value: str = "max_temperature") -> None:
    """``key<TAB>value`` text output, one line per row."""
    (df.select(F.concat_ws("\t", F.col(key).cast("string"), F.col(value).cast("string")).alias("value"))
     .write.text(path))


def read_year_value_text(spark: SparkSession, path: str, key: str = "year", value: str = "max_temperature") -> DataFrame:
    parts = F.split(F.col("value"), "\t")
    return spark.read.text(path).select(parts[0].cast("int").alias(key), parts[1].cast("int").alias(value))


def yearly_max_reading(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Decode raw weather lines, keep valid readings and report the highest temperature per year.

    Writes ``year<TAB>max`` text and returns it read back as ``year int, max_temperature int``.
    The malformed and missing counters are collected during the same scan.
    """
    result, _ = yearly_max(weather_lines(spark, data_dir))
    output = output or work_path(spark, "yearly_max_reading")
    write_year_value_text(result.repartition(1), output)  # one row per year
    return read_year_value_text(spark, output)


def yearly_max_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yearly maxima as a lazy plan, without writing text (for composition and timing)."""
    return yearly_max(weather_lines(spark, data_dir))[0]


def max_reading_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, the whole reading holding the highest temperature.

    Ties go to the smallest station, then the earliest time.  ``min_by`` over a composite
    ordering key is a partial aggregate, so each task reduces its rows before the shuffle.
    """
    readings = W.valid_readings(weather_lines(spark, data_dir))
    rank_key = F.struct(-F.col("temperature"), F.col("station"), F.col("observed_at"))
    record = F.struct("station", "observed_at", "temperature", "quality")
    best = readings.groupBy("year").agg(F.min_by(record, rank_key).alias("r"))
    return best.select("year", "r.station", "r.observed_at", "r.temperature", "r.quality")


# ---- stations --------------------------------------------------------------------------------

def max_reading_by_station_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximum per station id first, then labelled with every distinct listed name.

    Aggregating before the join shrinks the fact side to one row per station.
    """
    readings = W.valid_readings(weather_lines(spark, data_dir))
    per_station = readings.groupBy("station").agg(F.max("temperature").alias("max_temperature"))
    names = W.decode_stations(station_lines(spark, data_dir), strip_leading=False)
    return join_bounded(per_station, names, "station").select("station", "name", "max_temperature")


def attach_station_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid reading joined to its station's distinct names (inner, one-to-many).

    The station list is a bounded dimension: it is broadcast after a row-count check, so the
    reading side (and its hot station) never shuffles.  Past the bound both sides shuffle and
    adaptive execution splits the hot station's partition.
    """
    readings = W.valid_readings(weather_lines(spark, data_dir)).select("station", "observed_at", "temperature")
    names = W.decode_stations(station_lines(spark, data_dir), strip_leading=False)
    return join_bounded(readings, names, "station").select("station", "name", "observed_at", "temperature")


def load_station_table(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Decode the station list into a ``(station, name)`` dimension table and write it.

    The number of rejected lines is a side counter.
    """
    lines = station_lines(spark, data_dir)
    counted, _ = observe_counters(lines, "station_lines", rejected=~W.station_line_ok(F.col("line")))
    stations = W.decode_stations(counted, strip_leading=True)
    output = output or work_path(spark, "station_table")
    stations.write.parquet(output)
    return spark.read.parquet(output)


def station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer match of listed stations against stations with valid readings."""
    listed = (W.decode_stations(station_lines(spark, data_dir), strip_leading=True)
              .groupBy("station")
              .agg(F.min(F.when(F.col("name") != "", F.col("name"))).alias("nonblank"))
              .select("station", F.coalesce("nonblank", F.lit("")).alias("name"), F.lit(True).alias("listed")))
    reporting = (W.valid_readings(weather_lines(spark, data_dir))
                 .groupBy("station")
                 .agg(F.count(F.lit(1)).alias("readings"), F.min("year").alias("first_year"),
                      F.max("year").alias("last_year")))
    joined = listed.join(reporting, "station", "full")
    return joined.select("station", F.coalesce("listed", F.lit(False)).alias("listed"), "name",
                         F.coalesce("readings", F.lit(0)).cast("long").alias("readings"), "first_year", "last_year")


def unlisted_station_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations with valid readings that the station list lacks (anti-join), with counts."""
    listed = W.decode_stations(station_lines(spark, data_dir), strip_leading=True).select("station").distinct()
    per_station = (W.valid_readings(weather_lines(spark, data_dir))
                   .groupBy("station")
                   .agg(F.count(F.lit(1)).alias("readings"), F.min("year").alias("first_year"),
                        F.max("year").alias("last_year")))
    return join_bounded(per_station, listed, "station", how="left_anti")


# ---- counters and distributions ----------------------------------------------------------------

def weather_quality_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality counters over all lines, as ``(counter, count)`` rows.

    TOTAL, MISSING and MALFORMED always appear; OVER_1000 and QUALITY_c when non-zero.
    One aggregation pass computes the fixed counters; a grouped count gives per-code counts.
    """
    line = F.col("line")
    lines = weather_lines(spark, data_dir)
    well = W.is_well_formed(line)
    temp = W.signed_int(W.temperature_text(line))
    fixed = lines.agg(
        F.count(F.lit(1)).alias("TOTAL"),
        count_when(W.is_missing(line)).alias("MISSING"),
        count_when(~well).alias("MALFORMED"),
        count_when(well & ~W.is_missing(line) & (temp > 1000)).alias("OVER_1000"),
    )
    fixed_rows = fixed.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("counter"), F.col(n).alias("count")) for n in ["TOTAL", "MISSING", "MALFORMED", "OVER_1000"]
    ])).alias("c")).select("c.counter", "c.count").where((F.col("count") > 0) | (F.col("counter") != "OVER_1000"))
    per_code = (lines.where(F.length(line) >= 93)
                .groupBy(F.concat(F.lit("QUALITY_"), F.substring(line, 93, 1)).alias("counter"))
                .agg(F.count(F.lit(1)).alias("count")))
    return fixed_rows.unionByName(per_code)


def missing_temperature_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of lines whose temperature is missing, and the count of malformed lines."""
    line = F.col("line")
    agg = weather_lines(spark, data_dir).agg(
        F.count(F.lit(1)).alias("total_lines"),
        count_when(W.is_missing(line)).alias("missing_lines"),
        count_when(~W.is_well_formed(line)).alias("malformed_lines"))
    pct = F.when(F.col("total_lines") > 0, F.lit(100.0) * F.col("missing_lines") / F.col("total_lines"))
    return agg.select("total_lines", "missing_lines", "malformed_lines", pct.cast("double").alias("missing_percent"))


def year_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year: distinct usaf ids, lines with a good quality code (missing included), all lines."""
    line = F.col("line")
    usable = weather_lines(spark, data_dir).where((F.length(line) >= 93) & F.substring(line, 16, 4).rlike("^[0-9]{4}$"))
    return usable.groupBy(W.year(line).alias("year")).agg(
        F.countDistinct(F.substring(line, 5, 6)).alias("stations"),
        count_when(W.is_good_quality(line)).alias("good"),
        F.count(F.lit(1)).alias("total"))


def temperature_distribution(spark: SparkSession, data_dir: str, width: int = 10) -> DataFrame:
    """Histogram of valid temperatures; the bin divides by ``width`` truncating toward zero."""
    line = F.col("line")
    temp = W.signed_int(W.temperature_text(line))
    return (weather_lines(spark, data_dir).where(W.is_valid(line))
            .groupBy((temp / F.lit(width)).cast("int").alias("bin"))
            .agg(F.count(F.lit(1)).alias("readings")))


def mean_daily_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and month-day, the floor of the mean over dates of each date's maximum."""
    line = F.col("line")
    daily = (weather_lines(spark, data_dir).where(W.is_valid(line))
             .groupBy(W.station_id(line).alias("station"), F.substring(line, 16, 8).alias("date"))
             .agg(F.max(W.signed_int(W.temperature_text(line))).alias("daily_max")))
    per_day = daily.groupBy("station", F.substring("date", 5, 4).alias("month_day")).agg(
        F.sum("daily_max").alias("s"), F.count(F.lit(1)).alias("n"))
    return per_day.select("station", "month_day", F.floor(F.col("s") / F.col("n")).cast("int").alias("mean_max"))


def flag_implausible_readings(spark: SparkSession, data_dir: str, limit: int = 1000) -> DataFrame:
    """Valid readings with an ``implausible`` flag for values above ``limit``; none are dropped."""
    readings = W.valid_readings(weather_lines(spark, data_dir))
    flagged = readings.select("station", "observed_at", "temperature",
                              (F.col("temperature") > limit).alias("implausible"))
    counted, _ = observe_counters(flagged, "implausible_readings", implausible=F.col("implausible"))
    return counted


def lookup_readings_by_temperature(spark: SparkSession, data_dir: str, target: int = 0, output: str | None = None) -> DataFrame:
    """All valid readings whose temperature equals ``target`` (tenths), from files sorted by temperature.

    The sorted files and the range of each are kept under ``output``.  Further lookups with the same folder open only files
    that hold the temperature, until the archive changes.
    """
    steps, archive = StepStore(spark, output or work_path(spark, "readings_by_temperature")), [table_path(data_dir, "weather_lines")]
    order = [F.col("temperature"), F.col("line")]
    readings = steps.step("sorted", archive, lambda: W.valid_readings(weather_lines(spark, data_dir)).select("temperature", "line")
                          .repartitionByRange(*order).sortWithinPartitions(*order), version=1)
    files = files_with_key(steps.step("ranges", archive, lambda: key_ranges(readings, "temperature").coalesce(1), version=1), target)
    hits = spark.read.parquet(*files).where(F.col("temperature") == target) if files else readings.where("false")
    return hits.select(W.station_id(F.col("line")).alias("station"), W.observed_at(F.col("line")).alias("observed_at"), "temperature", "line")


def latest_readings_per_station(spark: SparkSession, data_dir: str, as_of: str = "2000-01-01 00:00:00",
                                n: int = 10) -> DataFrame:
    """For every station, its newest ``n`` valid readings at or before ``as_of`` (UTC).

    Exact duplicate lines count once.  The ranking is salted so a hot station is reduced in
    slices before its final top-n.
    """
    lines = weather_lines(spark, data_dir).distinct()
    readings = W.valid_readings(lines).where(F.col("observed_at") <= F.to_timestamp(F.lit(as_of)))
    ranked = top_n_per_group(readings.select("station", "observed_at", "temperature", "line"), ["station"],
                             [F.col("observed_at").desc(), F.col("temperature").desc(), F.col("line")], n)
    return ranked.select("station", F.col("rank").cast("int"), "observed_at", "temperature")


def sql_view_station_max(spark: SparkSession, data_dir: str, first_year: int = 1950, last_year: int = 1999) -> DataFrame:
    """Parameterized SQL over a registered view of valid readings: max per station in a year range."""
    readings = W.valid_readings(weather_lines(spark, data_dir)).select("station", "year", "temperature")
    readings.createOrReplaceTempView("valid_readings")
    return spark.sql(
        "SELECT station, max(temperature) AS max_temperature FROM valid_readings "
        "WHERE year BETWEEN :first_year AND :last_year GROUP BY station",
        args={"first_year": first_year, "last_year": last_year})


# ---- several outputs from one scan -------------------------------------------------------------

def weather_multi_insert(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """One scan feeding three yearly tables: maximum, minimum and count of valid readings.

    The per-year partial aggregate is computed once (one scan, one shuffle), persisted, and
    each branch table is written from it; the union of the branches is returned.
    """
    line = F.col("line")
    temp = W.signed_int(W.temperature_text(line))
    yearly = (weather_lines(spark, data_dir).where(W.is_valid(line))
              .groupBy(W.year(line).alias("year"))
              .agg(F.max(temp).alias("max"), F.min(temp).alias("min"), F.count(F.lit(1)).alias("count"))
              .persist())
    output = output or work_path(spark, "weather_multi_insert")
    branches = []
    for branch in ["max", "min", "count"]:
        path = f"{output}/{branch}"
        yearly.select(F.lit(branch).alias("branch"), "year", F.col(branch).cast("long").alias("value")) \
            .write.parquet(path)
        branches.append(spark.read.parquet(path))
    yearly.unpersist()
    out = branches[0]
    for b in branches[1:]:
        out = out.unionByName(b)
    return out


def split_good_bad_readings(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Every line goes to exactly one branch: the clean table, or quarantine with its reason.

    The decode runs once (the tagged lines are persisted); each branch is written from it.
    """
    line = F.col("line")
    reason = (F.when(~W.is_well_formed(line), F.lit("malformed"))
              .when(W.is_missing(line), F.lit("missing"))
              .when(~W.is_good_quality(line), F.lit("bad_quality")))
    tagged = weather_lines(spark, data_dir).select(line, reason.alias("reason")).persist()
    output = output or work_path(spark, "split_readings")
    tagged.where(F.col("reason").isNull()).select("line").write.parquet(f"{output}/clean")
    tagged.where(F.col("reason").isNotNull()).write.parquet(f"{output}/quarantine")
    tagged.unpersist()
    clean = spark.read.parquet(f"{output}/clean").select("line", F.lit(None).cast("string").alias("reason"))
    return clean.unionByName(spark.read.parquet(f"{output}/quarantine").select("line", "reason"))


def partition_readings_by_station(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Route every raw line to one folder per station and year; unroutable lines go to quarantine.

    Each folder is written by one task, except that a folder holding more rows than one file
    should is split over several tasks (see ``write_partitioned``).
    """
    line = F.col("line")
    routable = (F.length(line) >= 19) & F.substring(line, 5, 11).rlike("^[0-9]{11}$") & \
        F.substring(line, 16, 4).rlike("^[0-9]{4}$")
    routed = weather_lines(spark, data_dir).select(
        F.when(routable, W.station_id(line)).alias("station"),
        F.when(routable, W.year(line)).alias("year"), line)
    output = output or work_path(spark, "readings_by_station")
    good = routed.where(F.col("station").isNotNull())
    write_partitioned(good, ["station", "year"], f"{output}/routed")
    routed.where(F.col("station").isNull()).select("line").write.parquet(f"{output}/quarantine")
    # The routing is a pure function of the line, so the written layout is described by the
    # same plan; re-listing thousands of folders just to read them back is avoided.
    return routed


def sort_readings_by_temperature(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Globally sort valid readings by temperature (ties by line) into range-partitioned files.

    Spark samples range boundaries; each output file holds one contiguous temperature range,
    sorted, so file-name order is the total order and Parquet min/max statistics make point
    lookups by temperature skip files.  Positions come from per-file counts and row indexes.
    """
    readings = W.valid_readings(weather_lines(spark, data_dir)).select("temperature", "line")
    order = [F.col("temperature"), F.col("line")]
    output = output or work_path(spark, "readings_by_temperature")
    readings.repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(output)
    return positions_from_sorted_files(spark, output).select("position", "temperature", "line")


def positions_from_sorted_files(spark: SparkSession, path: str) -> DataFrame:
    """1-based positions over sorted files read in file-name order.

    Per-file row counts (one row per file) give each file's offset; ``_metadata.row_index``
    gives the place inside the file.
    """
    from pyspark.sql import Window
    df = spark.read.parquet(path).select("*", F.col("_metadata.file_name").alias("_file"),
                                         F.col("_metadata.row_index").alias("_row"))
    counts = df.groupBy("_file").count()
    w = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_file", F.coalesce(F.sum("count").over(w), F.lit(0)).alias("_before"))
    return (df.join(F.broadcast(offsets), "_file")
            .withColumn("position", F.col("_before") + F.col("_row") + 1)
            .drop("_file", "_row", "_before"))


# ---- exports -----------------------------------------------------------------------------------

def readings_to_json_lines(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Export valid readings as one JSON object per line into a text folder."""
    line = F.col("line")
    obj = F.to_json(F.struct(W.station_id(line).alias("station"), F.substring(line, 16, 12).alias("observed_at"),
                             W.signed_int(W.temperature_text(line)).alias("temperature"),
                             W.quality_code(line).alias("quality")))
    output = output or work_path(spark, "readings_json")
    weather_lines(spark, data_dir).where(W.is_valid(line)).select(obj.alias("value")).write.text(output)
    return spark.read.text(output).select(F.col("value").alias("json"))


def readings_to_cells(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Load valid readings into a cell table keyed by station + reversed epoch milliseconds.

    Newer readings sort first within a station.  One cell per row key; a clash keeps the
    largest temperature.  The table is written sorted by row key.
    """
    readings = W.valid_readings(weather_lines(spark, data_dir))
    # Decimal arithmetic: times before 1970 push the difference past the long range.
    reversed_ms = (F.lit(9223372036854775807).cast("decimal(20,0)")
                   - F.unix_millis(F.col("observed_at")).cast("decimal(20,0)"))
    row_key = F.concat(F.col("station"), F.lpad(reversed_ms.cast("string"), 19, "0"))
    cells = (readings.where(F.col("observed_at").isNotNull())
             .groupBy(row_key.alias("row_key")).agg(F.max("temperature").alias("t"))
             .select("row_key", F.lit("data").alias("family"), F.lit("airtemp").alias("qualifier"),
                     F.col("t").cast("string").alias("value")))
    output = output or work_path(spark, "reading_cells")
    cells.repartitionByRange("row_key").sortWithinPartitions("row_key").write.parquet(output)
    return spark.read.parquet(output)


def readings_record_round_trip(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write valid readings as Avro records, then read them back through a projected reader schema."""
    from tidepool.sources.records import read_avro, write_avro
    readings = W.valid_readings(weather_lines(spark, data_dir)).select(
        "station", F.date_format("observed_at", "yyyyMMddHHmm").alias("observed_at"), "temperature", "quality")
    output = output or work_path(spark, "readings_avro")
    write_avro(readings, output)
    reader_schema = {
        "type": "record", "name": "Reading",
        "fields": [{"name": "station", "type": "string"}, {"name": "temperature", "type": ["null", "int"]}],
    }
    return read_avro(spark, output, reader_schema).select("station", F.col("temperature").cast("int"))


# ---- two sources -------------------------------------------------------------------------------

def climate_data_lines(lines: DataFrame) -> DataFrame:
    """Decoded monthly climate data lines; headers and unparseable maxima are dropped."""
    line = F.col("line")
    value = W.climate_max_tenths(F.regexp_replace(line, r"\*", " "))
    month = F.trim(F.substring(line, 10, 2))
    is_data = W.climate_year_ok(line) & month.rlike("^[0-9]{1,2}$") & month.try_cast("int").between(1, 12)
    return lines.where(is_data & value.isNotNull()).select(
        "source_file", F.substring(line, 4, 4).cast("int").alias("year"),
        month.try_cast("int").alias("month"), value.alias("max_temperature"))


def decode_monthly_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed year-month maxima from monthly climate text files; skips are counted per reason."""
    lines = read_table(spark, data_dir, "climate_lines", ["source_file", "line"])
    line = F.col("line")
    month = F.trim(F.substring(line, 10, 2))
    is_data = W.climate_year_ok(line) & month.rlike("^[0-9]{1,2}$") & month.try_cast("int").between(1, 12)
    text = F.trim(F.substring(line, 14, 5))
    counted, _ = observe_counters(lines, "climate_lines",
                                  header=~is_data,
                                  missing=is_data & (text == "---"),
                                  unparseable=is_data & (text != "---") & W.climate_max_tenths(
                                      F.regexp_replace(line, r"\*", " ")).isNull())
    return climate_data_lines(counted)


def max_temperature_multi_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly maximum over weather lines and climate files, each decoded its own way."""
    line = F.col("line")
    s1 = (weather_lines(spark, data_dir).where(W.is_valid(line))
          .select(W.year(line).alias("year"), W.signed_int(W.temperature_text(line)).alias("t")))
    climate = read_table(spark, data_dir, "climate_lines", ["source_file", "line"])
    value = W.climate_max_tenths(F.regexp_replace(line, r"\*", " "))
    s2 = climate.where(W.climate_year_ok(line) & value.isNotNull()).select(
        F.substring(line, 4, 4).cast("int").alias("year"), value.alias("t"))
    return s1.unionByName(s2).groupBy("year").agg(F.max("t").alias("max_temperature"))


# ---- equivalent SQL (DuckDB) over the same tables----------------------------------------------

VALID_READINGS_SQL = """
valid AS (
  SELECT line,
         substring(line, 5, 6) || '-' || substring(line, 11, 5) AS station,
         TRY_CAST(substring(line, 16, 4) AS INTEGER) AS year,
         try_strptime(substring(line, 16, 12), '%Y%m%d%H%M') AS observed_at,
         TRY_CAST(substring(line, 88, 5) AS INTEGER) AS temperature,
         substring(line, 93, 1) AS quality
  FROM weather_lines
  WHERE length(line) >= 93
    AND regexp_full_match(substring(line, 88, 5), '[+-][0-9]{4}')
    AND substring(line, 88, 5) <> '+9999'
    AND substring(line, 93, 1) IN ('0', '1', '4', '5', '9'))"""

LISTED_STATIONS_SQL = """
listed AS (
  SELECT DISTINCT substring(line, 1, 6) || '-' || substring(line, 8, 5) AS station,
         {trim}(substring(line, 14, 29)) AS name
  FROM station_lines
  WHERE length(line) >= 42 AND regexp_full_match(substring(line, 1, 6), '[0-9]{{6}}')
    AND regexp_full_match(substring(line, 8, 5), '[0-9]{{5}}'))"""

YEARLY_MAX_READING_SQL = f"WITH {VALID_READINGS_SQL} SELECT year, max(temperature) AS max_temperature FROM valid GROUP BY year"

MAX_READING_RECORD_SQL = f"""WITH {VALID_READINGS_SQL},
d AS (SELECT DISTINCT line, station, year, observed_at, temperature, quality FROM valid)
SELECT year, station, observed_at, temperature, quality FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY temperature DESC, station, observed_at) AS r FROM d)
WHERE r = 1"""

MAX_READING_BY_STATION_NAME_SQL = f"""WITH {VALID_READINGS_SQL}, {LISTED_STATIONS_SQL.format(trim='rtrim')}
SELECT v.station, l.name, max(v.temperature) AS max_temperature
FROM valid v JOIN listed l ON v.station = l.station GROUP BY v.station, l.name"""

ATTACH_STATION_NAME_SQL = f"""WITH {VALID_READINGS_SQL}, {LISTED_STATIONS_SQL.format(trim='rtrim')}
SELECT v.station, l.name, v.observed_at, v.temperature FROM valid v JOIN listed l ON v.station = l.station"""

WEATHER_QUALITY_COUNTERS_SQL = """
WITH t AS (SELECT line, substring(line, 88, 5) AS tt,
                  length(line) >= 93 AND regexp_full_match(substring(line, 88, 5), '[+-][0-9]{4}') AS well
           FROM weather_lines)
SELECT 'TOTAL' AS counter, count(*) AS count FROM t
UNION ALL SELECT 'MISSING', count(*) FILTER (WHERE tt = '+9999') FROM t
UNION ALL SELECT 'MALFORMED', count(*) FILTER (WHERE NOT well) FROM t
UNION ALL SELECT 'OVER_1000', c FROM (SELECT count(*) FILTER (WHERE well AND tt <> '+9999' AND TRY_CAST(tt AS INTEGER) > 1000) AS c FROM t) WHERE c > 0
UNION ALL SELECT 'QUALITY_' || substring(line, 93, 1), count(*) FROM t WHERE length(line) >= 93 GROUP BY 1"""

MISSING_TEMPERATURE_RATE_SQL = """
SELECT count(*) AS total_lines,
       count(*) FILTER (WHERE substring(line, 88, 5) = '+9999') AS missing_lines,
       count(*) FILTER (WHERE NOT (length(line) >= 93 AND regexp_full_match(substring(line, 88, 5), '[+-][0-9]{4}'))) AS malformed_lines,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE substring(line, 88, 5) = '+9999') / count(*) END AS missing_percent
FROM weather_lines"""

YEAR_STATS_SQL = """
SELECT CAST(substring(line, 16, 4) AS INTEGER) AS year, count(DISTINCT substring(line, 5, 6)) AS stations,
       count(*) FILTER (WHERE substring(line, 93, 1) IN ('0', '1', '4', '5', '9')) AS good, count(*) AS total
FROM weather_lines WHERE length(line) >= 93 AND regexp_full_match(substring(line, 16, 4), '[0-9]{4}') GROUP BY 1"""

TEMPERATURE_DISTRIBUTION_SQL = f"""WITH {VALID_READINGS_SQL}
SELECT CAST(trunc(temperature / 10) AS INTEGER) AS bin, count(*) AS readings FROM valid GROUP BY 1"""

MEAN_DAILY_MAX_SQL = f"""WITH {VALID_READINGS_SQL},
daily AS (SELECT station, substring(line, 16, 8) AS d, max(temperature) AS m FROM valid GROUP BY 1, 2)
SELECT station, substring(d, 5, 4) AS month_day, CAST(floor(sum(m) / count(*)) AS INTEGER) AS mean_max FROM daily GROUP BY 1, 2"""

CLIMATE_VALUE_SQL = """round(TRY_CAST(CASE WHEN regexp_full_match(trim(replace(substring(line, 14, 5), '*', ' ')), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)')
       THEN trim(replace(substring(line, 14, 5), '*', ' ')) END AS DECIMAL(12, 2)) * 10)"""

DECODE_MONTHLY_CLIMATE_SQL = f"""
SELECT source_file, CAST(substring(line, 4, 4) AS INTEGER) AS year, CAST(trim(substring(line, 10, 2)) AS INTEGER) AS month,
       CAST({CLIMATE_VALUE_SQL} AS INTEGER) AS max_temperature
FROM climate_lines
WHERE regexp_full_match(substring(line, 4, 4), '[0-9]{{4}}') AND regexp_full_match(trim(substring(line, 10, 2)), '[0-9]{{1,2}}')
  AND TRY_CAST(trim(substring(line, 10, 2)) AS INTEGER) BETWEEN 1 AND 12 AND {CLIMATE_VALUE_SQL} IS NOT NULL"""

MAX_TEMPERATURE_MULTI_SOURCE_SQL = f"""WITH {VALID_READINGS_SQL},
c AS (SELECT CAST(substring(line, 4, 4) AS INTEGER) AS year, CAST({CLIMATE_VALUE_SQL} AS INTEGER) AS t FROM climate_lines
      WHERE regexp_full_match(substring(line, 4, 4), '[0-9]{{4}}') AND {CLIMATE_VALUE_SQL} IS NOT NULL)
SELECT year, max(t) AS max_temperature FROM (SELECT year, temperature AS t FROM valid UNION ALL SELECT year, t FROM c) GROUP BY year"""

LOAD_STATION_TABLE_SQL = f"WITH {LISTED_STATIONS_SQL.format(trim='trim')} SELECT station, name FROM listed"

STATION_COVERAGE_SQL = f"""WITH {VALID_READINGS_SQL}, {LISTED_STATIONS_SQL.format(trim='trim')},
l AS (SELECT station, coalesce(min(CASE WHEN name <> '' THEN name END), '') AS name FROM listed GROUP BY station),
r AS (SELECT station, count(*) AS readings, min(year) AS first_year, max(year) AS last_year FROM valid GROUP BY station)
SELECT coalesce(l.station, r.station) AS station, l.station IS NOT NULL AS listed, l.name,
       coalesce(r.readings, 0) AS readings, r.first_year, r.last_year
FROM l FULL OUTER JOIN r ON l.station = r.station"""

UNLISTED_STATION_READINGS_SQL = f"""WITH {VALID_READINGS_SQL}, {LISTED_STATIONS_SQL.format(trim='trim')}
SELECT station, count(*) AS readings, min(year) AS first_year, max(year) AS last_year FROM valid
WHERE station NOT IN (SELECT station FROM listed) GROUP BY station"""

LOOKUP_READINGS_BY_TEMPERATURE_SQL = f"WITH {VALID_READINGS_SQL} SELECT station, observed_at, temperature, line FROM valid WHERE temperature = 0"

LATEST_READINGS_PER_STATION_SQL = f"""WITH {VALID_READINGS_SQL},
d AS (SELECT DISTINCT line, station, observed_at, temperature FROM valid WHERE observed_at <= TIMESTAMP '2000-01-01 00:00:00')
SELECT station, CAST(r AS INTEGER) AS rank, observed_at, temperature FROM (
  SELECT *, row_number() OVER (PARTITION BY station ORDER BY observed_at DESC, temperature DESC, line) AS r FROM d) WHERE r <= 10"""

FLAG_IMPLAUSIBLE_READINGS_SQL = f"WITH {VALID_READINGS_SQL} SELECT station, observed_at, temperature, temperature > 1000 AS implausible FROM valid"

WEATHER_MULTI_INSERT_SQL = f"""WITH {VALID_READINGS_SQL}
SELECT 'max' AS branch, year, CAST(max(temperature) AS BIGINT) AS value FROM valid GROUP BY year
UNION ALL SELECT 'min', year, CAST(min(temperature) AS BIGINT) FROM valid GROUP BY year
UNION ALL SELECT 'count', year, count(*) FROM valid GROUP BY year"""

SPLIT_GOOD_BAD_READINGS_SQL = """
SELECT line, CASE WHEN NOT (length(line) >= 93 AND regexp_full_match(substring(line, 88, 5), '[+-][0-9]{4}')) THEN 'malformed'
                  WHEN substring(line, 88, 5) = '+9999' THEN 'missing'
                  WHEN substring(line, 93, 1) NOT IN ('0', '1', '4', '5', '9') THEN 'bad_quality' END AS reason
FROM weather_lines"""

PARTITION_READINGS_BY_STATION_SQL = """
SELECT CASE WHEN ok THEN substring(line, 5, 6) || '-' || substring(line, 11, 5) END AS station,
       CASE WHEN ok THEN CAST(substring(line, 16, 4) AS INTEGER) END AS year, line
FROM (SELECT line, length(line) >= 19 AND regexp_full_match(substring(line, 5, 11), '[0-9]{11}')
                   AND regexp_full_match(substring(line, 16, 4), '[0-9]{4}') AS ok FROM weather_lines)"""

SORT_READINGS_BY_TEMPERATURE_SQL = f"""WITH {VALID_READINGS_SQL}
SELECT row_number() OVER (ORDER BY temperature, line) AS position, temperature, line FROM valid"""

SQL_VIEW_STATION_MAX_SQL = f"WITH {VALID_READINGS_SQL} SELECT station, max(temperature) AS max_temperature FROM valid WHERE year BETWEEN 1950 AND 1999 GROUP BY station"

READINGS_RECORD_ROUND_TRIP_SQL = f"WITH {VALID_READINGS_SQL} SELECT station, temperature FROM valid"

READINGS_TO_CELLS_SQL = f"""WITH {VALID_READINGS_SQL}
SELECT station || lpad(CAST(CAST(9223372036854775807 AS HUGEINT) - epoch_ms(observed_at) AS VARCHAR), 19, '0') AS row_key,
       'data' AS family, 'airtemp' AS qualifier, CAST(max(temperature) AS VARCHAR) AS value
FROM valid WHERE observed_at IS NOT NULL GROUP BY 1"""

READINGS_TO_JSON_LINES_SQL = f"""WITH {VALID_READINGS_SQL}
SELECT CAST(json_object('station', station, 'observed_at', substring(line, 16, 12), 'temperature', temperature,
                        'quality', quality) AS VARCHAR) AS json FROM valid"""
