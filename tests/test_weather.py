"""Weather decoding and aggregation on the classic five-line sample and on odd lines."""

from __future__ import annotations

from tidepool.plans import weather

# The five sample observation lines of the archive format (station, time, temperature, quality).
SAMPLE = [
    "0067011990999991950051507004+68750+023550FM-12+038299999V0203301N00671220001CN9999999N9+00001+99999999999",
    "0043011990999991950051512004+68750+023550FM-12+038299999V0203201N00671220001CN9999999N9+00221+99999999999",
    "0043011990999991950051518004+68750+023550FM-12+038299999V0203201N00261220001CN9999999N9-00111+99999999999",
    "0043012650999991949032412004+62300+010750FM-12+048599999V0202701N00461220001CN0500001N9+01111+99999999999",
    "0043012650999991949032418004+62300+010750FM-12+048599999V0202701N00461220001CN0500001N9+00781+99999999999",
]


def _lines(spark, lines):
    return spark.createDataFrame([("f.gz", l) for l in lines], "source_file string, line string")


def test_yearly_maximum_of_sample(spark, table_dir):
    d = table_dir(weather_lines=_lines(spark, SAMPLE))
    got = {r["year"]: r["max_temperature"] for r in weather.yearly_max_reading(spark, d).collect()}
    assert got == {1949: 111, 1950: 22}


def test_missing_bad_quality_and_malformed_lines_are_skipped(spark, table_dir):
    # Deliberately corrupted copies of the sample lines, made up for the test.
    missing = SAMPLE[0][:87] + "+9999" + "1" + SAMPLE[0][93:]
    bad_quality = SAMPLE[1][:92] + "2" + SAMPLE[1][93:]
    unsigned = SAMPLE[2][:87] + "00111" + SAMPLE[2][92:]
    letters = SAMPLE[3][:87] + "+00e1" + SAMPLE[3][92:]
    short = SAMPLE[4][:90]
    d = table_dir(weather_lines=_lines(spark, [missing, bad_quality, unsigned, letters, short, "", SAMPLE[4]]))
    got = {r["year"]: r["max_temperature"] for r in weather.yearly_max_reading(spark, d).collect()}
    assert got == {1949: 78}
    counters = {r["counter"]: r["count"] for r in weather.weather_quality_counters(spark, d).collect()}
    assert counters["TOTAL"] == 7 and counters["MISSING"] == 1 and counters["MALFORMED"] == 4
    reasons = sorted((r["reason"] or "good") for r in weather.split_good_bad_readings(spark, d).collect())
    assert reasons == ["bad_quality", "good", "malformed", "malformed", "malformed", "malformed", "missing"]


def test_values_over_a_thousand_are_kept_and_flagged(spark, table_dir):
    # A made-up implausible reading.
    hot = SAMPLE[3][:87] + "+1234" + SAMPLE[3][92:]
    d = table_dir(weather_lines=_lines(spark, [hot, SAMPLE[4]]))
    assert {r["year"]: r["max_temperature"] for r in weather.yearly_max_reading(spark, d).collect()} == {1949: 1234}
    flags = sorted((r["temperature"], r["implausible"]) for r in weather.flag_implausible_readings(spark, d).collect())
    assert flags == [(78, False), (1234, True)]


def test_station_names_join_and_truncating_bins(spark, table_dir):
    stations = spark.createDataFrame([
        ("USAF   WBAN  STATION NAME",), ("",),
        ("011990 99999 SIHCCAJAVRI                   NO",),
        ("012650 99999 TYNSET-HANSMOEN               NO",),
        ("012650 99999 TYNSET-HANSMOEN               NO",),
        ("01A650 99999 BROKEN ID                     NO",)], "line string")
    d = table_dir(weather_lines=_lines(spark, SAMPLE), station_lines=stations)
    joined = weather.attach_station_name(spark, d).collect()
    assert sorted(r["name"] for r in joined) == ["SIHCCAJAVRI"] * 3 + ["TYNSET-HANSMOEN"] * 2
    bins = {r["bin"]: r["readings"] for r in weather.temperature_distribution(spark, d).collect()}
    assert bins == {0: 1, 2: 1, -1: 1, 11: 1, 7: 1}
    per_station = {(r["station"], r["name"]): r["max_temperature"] for r in weather.max_reading_by_station_name(spark, d).collect()}
    assert per_station == {("011990-99999", "SIHCCAJAVRI"): 22, ("012650-99999", "TYNSET-HANSMOEN"): 111}


def test_climate_lines_skip_headers_missing_and_garbled(spark, table_dir):
    rows = [("c.txt", l) for l in [
        "Location 191 E 387 N", "   yyyy  mm   tmax    tmin",
        "   1982   1    7.5    -5.3", "   1982   2  -17.5*   -3.7", "   1982   3    ---    -2.4",
        "   1982   4    X.5     9.4", "   1983   5   18.7    11.4  Provisional"]]
    d = table_dir(climate_lines=spark.createDataFrame(rows, "source_file string, line string"))
    got = sorted((r["year"], r["month"], r["max_temperature"]) for r in weather.decode_monthly_climate(spark, d).collect())
    assert got == [(1982, 1, 75), (1982, 2, -175), (1983, 5, 187)]


def test_routed_folders_hold_only_their_station_and_year(spark, table_dir, tmp_path):
    # One made-up unroutable line besides the sample.
    d = table_dir(weather_lines=_lines(spark, SAMPLE + ["short line"]))
    out = str(tmp_path / "routed")
    got = weather.partition_readings_by_station(spark, d, output=out).collect()
    assert len(got) == 6 and sum(r["station"] is None for r in got) == 1
    import os
    for station in ("011990-99999", "012650-99999"):
        folders = os.listdir(os.path.join(out, "routed", f"station={station}"))
        for f in folders:
            year = int(f.split("=")[1])
            lines = [r["line"] for r in spark.read.parquet(os.path.join(out, "routed", f"station={station}", f)).collect()]
            assert lines and all(l[4:10] + "-" + l[10:15] == station and int(l[15:19]) == year for l in lines)
    assert spark.read.parquet(os.path.join(out, "quarantine")).count() == 1
