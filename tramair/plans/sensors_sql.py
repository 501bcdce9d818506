"""Oracle SQL (DuckDB dialect) for the sensor jobs.

Each constant states, over the input tables registered as views under their
own names, what the job of the same name returns.  The tests run them in
DuckDB and compare with the Spark jobs.  The text is assembled from the
shared building blocks below so every statement reads the same rules.
"""

from __future__ import annotations

from tramair.functions.measures import MEASURES, NUMBER_PATTERN
from tramair.functions.pollution import INDEX_WEIGHTS
from tramair.functions.timeparse import WALL_CLOCK_PATTERN


def _q(name: str) -> str:
    return f'"{name}"'


def _number(text: str) -> str:
    return f"CASE WHEN regexp_matches({text}, '{NUMBER_PATTERN}') THEN TRY_CAST(trim({text}) AS DOUBLE) END"


def measure_sql(col: str) -> str:
    """A raw measure cell converted to DOUBLE."""
    t = f"trim(replace({col}, ',', '.'))"
    return (
        f"CASE WHEN {col} IS NULL THEN NULL "
        f"WHEN contains({t}, '<') THEN ({_number(f'replace({t}, {chr(39)}<{chr(39)}, {chr(39)}{chr(39)})')}) / 2.0::DOUBLE "
        f"WHEN contains({t}, '>') THEN {_number(f'replace({t}, {chr(39)}>{chr(39)}, {chr(39)}{chr(39)})')} "
        f"WHEN {t} = 'ND' THEN NULL "
        f"ELSE {_number(t)} END"
    )


def wall_clock_sql(col: str) -> str:
    t = f"trim({col})"
    return (
        f"CASE WHEN regexp_matches({t}, '{WALL_CLOCK_PATTERN}') THEN "
        f"try_strptime(substr({t}, 1, 10) || ' ' || substr({t}, 12, 8), '%Y-%m-%d %H:%M:%S') END"
    )


def _weight_sum(measures: str) -> str:
    terms = " + ".join(
        f"CASE WHEN list_contains({measures}, '{m}') THEN {w}::DOUBLE ELSE 0.0::DOUBLE END"
        for m, w in INDEX_WEIGHTS.items()
    )
    return f"(0.0::DOUBLE + {terms})"


def _score(m: str) -> str:
    x = _q(m)
    return {
        "NO2": f"{x} / 200.0::DOUBLE",
        "PM10": f"{x} / 50.0::DOUBLE",
        "PM2_5": f"{x} / 25.0::DOUBLE",
        "NO": f"{x} / 400.0::DOUBLE",
        "CO2": f"greatest({x} - 400.0::DOUBLE, 0.0::DOUBLE) / 800.0::DOUBLE",
        "TEMP": f"abs({x} - 20.0::DOUBLE) / 15.0::DOUBLE",
        "HUMI": f"abs({x} - 50.0::DOUBLE) / 40.0::DOUBLE",
    }[m]


def _index(measures: str) -> str:
    terms = " + ".join(
        f"CASE WHEN list_contains({measures}, '{m}') THEN {w}::DOUBLE * coalesce({_score(m)}, 0.0::DOUBLE) "
        f"ELSE 0.0::DOUBLE END"
        for m, w in INDEX_WEIGHTS.items()
    )
    ws = _weight_sum(measures)
    return f"CASE WHEN {ws} > 0 THEN (0.0::DOUBLE + {terms}) / {ws} ELSE 0.0::DOUBLE END"


_KNOWN = "[" + ", ".join(f"'{m}'" for m in MEASURES) + "]"

SETS_CTE = f"""sets AS (
  SELECT file_id, trim(station_name) AS station,
         list_filter({_KNOWN}, lambda m: list_contains(list_transform(header, lambda h: upper(h)), m)) AS measures
  FROM monitor_files
)"""

LINES_CTE = """lines AS (SELECT DISTINCT ON (file_id, line_no) * FROM air_readings)"""

CLASSIFIED_CTE = f"""classified AS (
  SELECT l.*, s.station, s.measures, {wall_clock_sql('l.date_heure')} AS ts
  FROM lines l LEFT JOIN sets s USING (file_id)
)"""

_MEASURE_COLS = ",\n         ".join(
    f"CASE WHEN list_contains(measures, '{m}') THEN {measure_sql(_q(m))} END AS {_q(m)}" for m in MEASURES
)

READINGS_CTE = f"""readings AS (
  SELECT file_id, line_no, station, ts,
         {_MEASURE_COLS},
         received_at, measures
  FROM classified WHERE measures IS NOT NULL AND ts IS NOT NULL
)"""

_UNPIVOT = ", ".join(_q(m) for m in MEASURES)

FENCES_CTE = f"""vals AS (
  SELECT station, measure, value FROM (UNPIVOT (SELECT station, {_UNPIVOT} FROM readings)
    ON {_UNPIVOT} INTO NAME measure VALUE value)
  WHERE value IS NOT NULL AND NOT isnan(value)
),
pairs AS (
  SELECT DISTINCT station, unnest(measures) AS measure FROM sets
  WHERE station IN (SELECT station FROM readings)
),
ranked AS (
  SELECT station, measure, value,
         row_number() OVER (PARTITION BY station, measure ORDER BY value) AS rn,
         count(*) OVER (PARTITION BY station, measure) AS n
  FROM vals
),
quartiles AS (
  SELECT station, measure, max(n) AS n,
         max(CASE WHEN rn = (n + 3) // 4 THEN value END) AS q1,
         max(CASE WHEN rn = (3 * n + 3) // 4 THEN value END) AS q3
  FROM ranked GROUP BY station, measure
),
fences AS (
  SELECT p.station, p.measure, CAST(coalesce(q.n, 0) AS BIGINT) AS n_values, q.q1, q.q3,
         CASE WHEN q.q1 IS NULL THEN NULL
              WHEN p.measure = 'TEMP' THEN q.q1 - 1.5::DOUBLE * (q.q3 - q.q1)
              ELSE greatest(q.q1 - 1.5::DOUBLE * (q.q3 - q.q1), 0.0::DOUBLE) END AS lo,
         q.q3 + 1.5::DOUBLE * (q.q3 - q.q1) AS hi
  FROM pairs p LEFT JOIN quartiles q USING (station, measure)
)"""

_WIDE = ",\n         ".join(
    f"max(CASE WHEN measure = '{m}' THEN lo END) AS lo_{m}, max(CASE WHEN measure = '{m}' THEN hi END) AS hi_{m}"
    for m in MEASURES
)
_MASKED = ",\n         ".join(
    f"CASE WHEN r.{_q(m)} BETWEEN w.lo_{m} AND w.hi_{m} AND NOT isnan(r.{_q(m)}) THEN r.{_q(m)} END AS {_q(m)}"
    for m in MEASURES
)

MASKED_CTE = f"""wide AS (
  SELECT station,
         {_WIDE}
  FROM fences GROUP BY station
),
masked AS (
  SELECT r.file_id, r.line_no, r.station, r.ts,
         {_MASKED},
         r.measures
  FROM readings r LEFT JOIN wide w USING (station)
),
indexed AS (
  SELECT *, {_index('measures')} AS pollution_index FROM masked
)"""

_COMPLETE = " AND ".join(f"(NOT list_contains(measures, '{m}') OR {_q(m)} IS NOT NULL)" for m in MEASURES)

COMPLETE_CTE = f"""complete AS (
  SELECT file_id, line_no, station, ts, "TEMP", "HUMI", pollution_index FROM indexed WHERE {_COMPLETE}
)"""

PROFILE_CTE = """profile AS (
  SELECT station, CAST(hour(ts) AS INTEGER) AS hour, avg(pollution_index) AS avg_index
  FROM indexed GROUP BY station, hour(ts)
)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


_BASE = (SETS_CTE, LINES_CTE, CLASSIFIED_CTE, READINGS_CTE)
_MASKING = _BASE + (FENCES_CTE, MASKED_CTE)

SENSOR_SETS_SQL = with_ctes(SETS_CTE) + f"""SELECT file_id, station, measures,
  CAST(len(measures) AS INTEGER) AS n_measures, {_weight_sum('measures')} AS weight_sum FROM sets"""

NORMALIZE_MEASURES_SQL = with_ctes(LINES_CTE) + "SELECT file_id, line_no, " + ", ".join(
    f"{measure_sql(_q(m))} AS {_q(m)}" for m in MEASURES
) + " FROM lines"

READINGS_INGEST_SQL = with_ctes(*_BASE) + "SELECT file_id, line_no, station, ts, " + ", ".join(
    _q(m) for m in MEASURES
) + ", received_at FROM readings"

QUARANTINE_SQL = with_ctes(SETS_CTE, LINES_CTE, CLASSIFIED_CTE) + """SELECT file_id, line_no, date_heure,
  CASE WHEN measures IS NULL THEN 'unknown_file' ELSE 'bad_time' END AS reason
FROM classified WHERE measures IS NULL OR ts IS NULL"""

UNION_STATIONS_SQL = with_ctes(*_BASE) + "SELECT file_id, line_no, station, ts, measures, " + ", ".join(
    _q(m) for m in MEASURES
) + " FROM readings"

IQR_FENCES_SQL = with_ctes(*_BASE, FENCES_CTE) + "SELECT station, measure, n_values, q1, q3, lo, hi FROM fences"

MASK_OUTLIERS_SQL = with_ctes(*_MASKING) + "SELECT file_id, line_no, station, ts, " + ", ".join(
    _q(m) for m in MEASURES
) + " FROM masked"

_LOST = " UNION ALL ".join(
    f"SELECT r.station, '{m}' AS measure, CAST(count(*) AS BIGINT) AS masked FROM readings r "
    f"JOIN masked k USING (file_id, line_no) WHERE r.{_q(m)} IS NOT NULL AND k.{_q(m)} IS NULL GROUP BY r.station"
    for m in MEASURES
)

MASKED_VALUE_COUNTS_SQL = with_ctes(*_MASKING, f"lost AS ({_LOST})") + """SELECT f.station, f.measure, f.n_values,
  CAST(coalesce(l.masked, 0) AS BIGINT) AS masked, f.lo, f.hi
FROM fences f LEFT JOIN lost l USING (station, measure)"""

POLLUTION_INDEX_SQL = with_ctes(*_MASKING) + "SELECT file_id, line_no, station, ts, pollution_index FROM indexed"

COMPLETE_CASES_SQL = with_ctes(*_MASKING, COMPLETE_CTE) + "SELECT * FROM complete"

HOURLY_PROFILE_SQL = with_ctes(*_MASKING, PROFILE_CTE) + "SELECT station, hour, avg_index FROM profile"

STATION_PEAK_HOUR_SQL = with_ctes(*_MASKING, PROFILE_CTE) + """SELECT station,
  CAST(arg_max(hour, struct_pack(a := avg_index, h := -hour)) AS INTEGER) AS peak_hour,
  max(avg_index) AS peak_index, CAST(count(*) AS INTEGER) AS n_hours
FROM profile GROUP BY station"""

PROFILE_WIDE_SQL = with_ctes(*_MASKING, PROFILE_CTE) + "SELECT station, " + ", ".join(
    f"coalesce(max(CASE WHEN hour = {h} THEN avg_index END), 0.0::DOUBLE) AS P_{h:02d}h" for h in range(24)
) + " FROM profile GROUP BY station"

DEDUP_ROWS_SQL = """SELECT file_id, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(DISTINCT line_no) AS BIGINT) AS lines,
  CAST((SELECT count(*) FROM (SELECT DISTINCT date_heure, "NO", "NO2", "PM10", "PM2_5", "CO2", "TEMP", "HUMI"
        FROM air_readings b WHERE b.file_id = a.file_id)) AS BIGINT) AS distinct_rows
FROM air_readings a GROUP BY file_id"""

_CELL_NULL = " + ".join(
    f"CASE WHEN list_contains(measures, '{m}') AND ({measure_sql(_q(m))}) IS NULL THEN 1 ELSE 0 END" for m in MEASURES
)
_CELL_CENSORED = " + ".join(
    f"CASE WHEN list_contains(measures, '{m}') AND (contains(trim(replace({_q(m)}, ',', '.')), '<') "
    f"OR contains(trim(replace({_q(m)}, ',', '.')), '>')) AND ({measure_sql(_q(m))}) IS NOT NULL THEN 1 ELSE 0 END"
    for m in MEASURES
)
_CELL_NAN = " + ".join(
    f"CASE WHEN list_contains(measures, '{m}') AND isnan({measure_sql(_q(m))}) THEN 1 ELSE 0 END" for m in MEASURES
)

READING_QUALITY_REPORT_SQL = with_ctes(SETS_CTE, LINES_CTE, CLASSIFIED_CTE) + f""", per_line AS (
  SELECT file_id, CASE WHEN ts IS NULL THEN 1 ELSE 0 END AS bad,
         CASE WHEN ts IS NULL THEN 0 ELSE {_CELL_NULL} END AS nulls,
         CASE WHEN ts IS NULL THEN 0 ELSE {_CELL_CENSORED} END AS censored,
         CASE WHEN ts IS NULL THEN 0 ELSE {_CELL_NAN} END AS nans
  FROM classified WHERE measures IS NOT NULL
),
per_file AS (
  SELECT file_id, count(*) AS lines, sum(bad) AS bad_time, sum(nulls) AS null_values,
         sum(censored) AS censored, sum(nans) AS nan_values
  FROM per_line GROUP BY file_id
),
delivered AS (SELECT file_id, count(*) AS delivered FROM air_readings GROUP BY file_id)
SELECT m.file_id,
  CAST(coalesce(d.delivered, 0) AS BIGINT) AS delivered,
  CAST(coalesce(p.lines, 0) AS BIGINT) AS lines,
  CAST(coalesce(d.delivered, 0) - coalesce(p.lines, 0) AS BIGINT) AS redelivered,
  CAST(coalesce(p.bad_time, 0) AS BIGINT) AS bad_time,
  CAST(coalesce(p.null_values, 0) AS BIGINT) AS null_values,
  CAST(coalesce(p.censored, 0) AS BIGINT) AS censored,
  CAST(coalesce(p.nan_values, 0) AS BIGINT) AS nan_values
FROM monitor_files m LEFT JOIN delivered d USING (file_id) LEFT JOIN per_file p USING (file_id)"""

STATION_COVERAGE_SQL = with_ctes(*_MASKING, COMPLETE_CTE) + """SELECT r.station,
  CAST(count(DISTINCT r.file_id) AS BIGINT) AS n_files, CAST(count(*) AS BIGINT) AS n_rows,
  min(r.ts) AS first_ts, max(r.ts) AS last_ts,
  CAST(count(DISTINCT date_trunc('hour', r.ts)) AS BIGINT) AS n_hours,
  CAST(coalesce(max(c.n), 0) AS BIGINT) AS complete_rows
FROM readings r LEFT JOIN (SELECT station, count(*) AS n FROM complete GROUP BY station) c USING (station)
GROUP BY r.station"""

LAG_CTE = """lagged AS (
  SELECT * FROM (
    SELECT file_id, line_no, station, ts, pollution_index,
           lag(pollution_index) OVER (PARTITION BY station ORDER BY ts, file_id, line_no) AS previous_index
    FROM complete) WHERE previous_index IS NOT NULL
)"""

FEATURES_CTE = """features AS (
  SELECT file_id, line_no, station, ts, CAST(hour(ts) AS INTEGER) AS hour, CAST(month(ts) AS INTEGER) AS month,
         CAST(dayofweek(ts) + 1 AS INTEGER) AS weekday, previous_index, pollution_index AS label,
         CASE WHEN substr(md5('41:' || CAST(file_id AS VARCHAR) || ':' || CAST(line_no AS VARCHAR)), 1, 8)
              < 'cccccccd' THEN 'train' ELSE 'test' END AS split
  FROM lagged
)"""

_FORECAST = _MASKING + (COMPLETE_CTE, LAG_CTE, FEATURES_CTE)

LAG_FEATURE_SQL = with_ctes(*_MASKING, COMPLETE_CTE, LAG_CTE) + "SELECT * FROM lagged"

FORECAST_FEATURES_SQL = with_ctes(*_FORECAST) + """SELECT file_id, line_no, station, ts, hour, month, weekday,
  previous_index, label FROM features"""

TRAIN_TEST_SPLIT_SQL = with_ctes(*_FORECAST) + "SELECT file_id, line_no, station, split FROM features"

STATION_MONTHLY_PROFILE_SQL = with_ctes(*_MASKING) + """SELECT station, CAST(month(ts) AS INTEGER) AS month,
  avg(pollution_index) AS avg_index, CAST(count(*) AS BIGINT) AS n_rows FROM indexed GROUP BY station, month(ts)"""

FILE_HEADER_CHECK_SQL = f"""WITH h AS (
  SELECT file_id, header, time_header, header[2:] AS tail,
         list_filter(list_transform(header[2:], lambda x: upper(x)), lambda x: list_contains({_KNOWN}, x)) AS kn
  FROM monitor_files
),
checks AS (
  SELECT file_id,
         coalesce(header[1] = time_header AND upper(header[1]) = 'DATE/HEURE', false) AS time_ok,
         list_filter(tail, lambda x: NOT list_contains({_KNOWN}, upper(x))) AS unknown,
         list_filter(kn, lambda x, i: list_position(kn, x) = i AND len(list_filter(kn, lambda y: y = x)) > 1)
           AS repeated,
         coalesce(len(list_filter(tail, lambda x: list_contains({_KNOWN}, upper(x)) AND x <> upper(x))) > 0, false)
           AS lower_case,
         len(kn) > 0 AS has_known
  FROM h
)
SELECT file_id, time_ok, unknown, repeated, lower_case, time_ok AND has_known AS valid FROM checks"""

POLLUTION_EPISODES_SQL = with_ctes(*_MASKING) + """, hourly AS (
  SELECT station, date_trunc('hour', ts) AS hour_ts, avg(pollution_index) AS mean FROM indexed GROUP BY ALL
),
numbered AS (
  SELECT *, hour_ts - to_hours(row_number() OVER (PARTITION BY station ORDER BY hour_ts)) AS run
  FROM hourly WHERE mean > 1.0 + 1e-9
)
SELECT station, CAST(min(hour_ts) AS TIMESTAMP) AS start_ts, CAST(count(*) AS BIGINT) AS n_hours,
  avg(mean) AS mean_index, max(mean) AS peak_index FROM numbered GROUP BY station, run"""

LIMIT_EXCEEDANCES_SQL = f"""WITH masked AS ({MASK_OUTLIERS_SQL}),
limits(measure, threshold) AS (VALUES ('NO', 400.0), ('NO2', 200.0), ('PM10', 50.0), ('PM2_5', 25.0), ('CO2', 1200.0)),
cells AS (UNPIVOT masked ON NO, NO2, PM10, PM2_5, CO2 INTO NAME measure VALUE value),
hourly AS (SELECT station, measure, date_trunc('hour', ts) AS hour_ts, avg(value) AS mean FROM cells GROUP BY ALL),
daily AS (
  SELECT station, measure, threshold, CAST(hour_ts AS DATE) AS day, count(*) AS hours,
    count(*) FILTER (mean > threshold + 1e-9) AS n_over, avg(mean) AS day_mean
  FROM hourly JOIN limits USING (measure) GROUP BY ALL
)
SELECT station, measure, CAST(year(day) AS INTEGER) AS year, CAST(sum(hours) AS BIGINT) AS n_hours, CAST(sum(n_over) AS BIGINT) AS hours_over,
  CAST(count(*) AS BIGINT) AS n_days, CAST(count(*) FILTER (day_mean > threshold + 1e-9) AS BIGINT) AS days_over, max(day_mean) AS max_day
FROM daily GROUP BY ALL"""

STATION_CORRELATIONS_SQL = with_ctes(*_MASKING) + """, hourly AS (
  SELECT station, date_trunc('hour', ts) AS slot, avg(pollution_index) AS mean FROM indexed GROUP BY ALL
),
deviations AS (SELECT station, slot, mean - avg(mean) OVER (PARTITION BY station, hour(slot)) AS d FROM hourly)
SELECT a.station AS station_a, b.station AS station_b, count(*) AS n_hours,
  CASE WHEN max(a.d) - min(a.d) > 1e-9 AND max(b.d) - min(b.d) > 1e-9 THEN corr(a.d, b.d) END AS correlation
FROM deviations a JOIN deviations b ON a.slot = b.slot AND a.station < b.station GROUP BY ALL HAVING count(*) >= 2"""
