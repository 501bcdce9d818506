"""Oracle SQL (DuckDB dialect) for the catalogue and network jobs."""

from __future__ import annotations

from tramair.functions.levels import LEVEL_RULES
from tramair.functions.measures import DECIMAL_PATTERN
from tramair.plans import sensors_sql as _S


def level_sql(col: str) -> str:
    """The level score of a text column."""
    whens = " ".join(f"WHEN contains(upper({col}), '{needle}') THEN {score}::DOUBLE" for needle, score in LEVEL_RULES)
    return f"CASE {whens} ELSE NULL END"


def decimal_comma_sql(col: str) -> str:
    t = f"replace({col}, ',', '.')"
    return f"CASE WHEN regexp_matches({t}, '{DECIMAL_PATTERN}') THEN TRY_CAST(trim({t}) AS DOUBLE) END"


def hash32_sql(col: str) -> str:
    """The signed 32-bit string hash over UTF-16 code units."""
    units = (
        f"flatten(list_transform(string_split({col}, ''), lambda ch: CASE WHEN unicode(ch) > 65535 THEN "
        f"[55296 + ((unicode(ch) - 65536) >> 10), 56320 + ((unicode(ch) - 65536) & 1023)] "
        f"ELSE [unicode(ch)] END))"
    )
    folded = f"list_reduce({units}, lambda h, u: (h * 31 + u) % 4294967296, 0::BIGINT)"
    return (
        f"CAST(CASE WHEN {col} IS NULL OR {col} = '' THEN 0 "
        f"WHEN {folded} >= 2147483648 THEN {folded} - 4294967296 ELSE {folded} END AS BIGINT)"
    )


PREPARED_CTE = f"""prepared AS (
  SELECT nom_de_la_station, nom_de_la_ligne, stop_lat, stop_lon, {level_sql('niveau')} AS pollution_air
  FROM (SELECT DISTINCT * FROM station_catalog)
)"""

CANON_CTE = """names AS (SELECT DISTINCT nom_de_la_station AS name FROM station_catalog WHERE nom_de_la_station IS NOT NULL),
canon AS (
  SELECT n.name, coalesce(arg_min(r.canonical_name, r.rule_order), n.name) AS canonical_name
  FROM names n LEFT JOIN name_rules r ON contains(n.name, r.pattern) AND r.pattern <> ''
  GROUP BY n.name
)"""

SCORES_CTE = """prepared_names AS (
  SELECT DISTINCT nom_de_la_station AS name FROM prepared WHERE nom_de_la_station IS NOT NULL
),
pcanon AS (
  SELECT n.name, coalesce(arg_min(r.canonical_name, r.rule_order), n.name) AS canonical_name
  FROM prepared_names n LEFT JOIN name_rules r ON contains(n.name, r.pattern) AND r.pattern <> ''
  GROUP BY n.name
),
scores AS (
  SELECT trim(c.canonical_name) AS station, max(coalesce(p.pollution_air, 0.0::DOUBLE)) AS score
  FROM prepared p JOIN pcanon c ON p.nom_de_la_station = c.name
  WHERE trim(c.canonical_name) <> ''
  GROUP BY trim(c.canonical_name)
)"""

STOPS_CTE = """stops AS (
  SELECT segment_id, reseau AS network, ligne AS line, CAST(i - 1 AS INTEGER) AS pos, stops[i] AS station
  FROM (SELECT *, generate_subscripts(stops, 1) AS i FROM route_segments)
),
members AS (
  SELECT DISTINCT line, trim(station) AS station FROM stops WHERE station IS NOT NULL AND trim(station) <> ''
),
station_lines AS (
  SELECT station, array_to_string(list_sort(list(DISTINCT line)), ' / ') AS lines,
         CAST(count(DISTINCT line) AS INTEGER) AS n_lines
  FROM members GROUP BY station
)"""

VERTICES_CTE = f"""vertices AS (SELECT {hash32_sql('station')} AS station_id, station, lines FROM station_lines)"""

EDGES_CTE = f"""pairs AS (
  SELECT segment_id, ligne AS label, CAST(i - 1 AS INTEGER) AS pos, trim(stops[i]) AS a, trim(stops[i + 1]) AS b
  FROM (SELECT *, generate_subscripts(stops, 1) AS i FROM route_segments) WHERE i < len(stops)
),
edges AS (
  SELECT segment_id, pos, a AS src, b AS dst, label FROM pairs
  UNION ALL
  SELECT segment_id, pos, b AS src, a AS dst, label FROM pairs
),
edges_ids AS (
  SELECT segment_id, pos, src, dst, {hash32_sql('src')} AS src_id, {hash32_sql('dst')} AS dst_id, label FROM edges
)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


ENCODE_LEVELS_SQL = f"""SELECT level_text, {level_sql('level_text')} AS score FROM (
  SELECT niveau AS level_text FROM station_catalog WHERE niveau IS NOT NULL
  UNION SELECT niveau_de_pollution_aux_particules FROM station_catalog
  WHERE niveau_de_pollution_aux_particules IS NOT NULL)"""

PREPARE_CATALOG_SQL = with_ctes(PREPARED_CTE) + "SELECT * FROM prepared"

PARSE_CATALOG_NUMBERS_SQL = with_ctes(PREPARED_CTE) + f"""SELECT nom_de_la_station AS station,
  nom_de_la_ligne AS line, {decimal_comma_sql('stop_lat')} AS lat, {decimal_comma_sql('stop_lon')} AS lon,
  pollution_air AS pollution FROM prepared"""

CANONICALIZE_STATIONS_SQL = with_ctes(CANON_CTE) + "SELECT name, canonical_name FROM canon"

STATION_MAX_SCORE_SQL = with_ctes(PREPARED_CTE, SCORES_CTE) + "SELECT station, score FROM scores"

LINE_SUMMARY_SQL = with_ctes(PREPARED_CTE) + """SELECT nom_de_la_ligne AS line, avg(pollution_air) AS avg_pollution,
  CAST(count(*) AS BIGINT) AS n_rows FROM prepared GROUP BY nom_de_la_ligne"""

CATALOG_ROUTE_MISMATCH_SQL = with_ctes(PREPARED_CTE, SCORES_CTE, STOPS_CTE) + """SELECT station, 'catalog_only' AS side
FROM (SELECT station FROM scores EXCEPT SELECT station FROM members)
UNION ALL
SELECT station, 'route_only' AS side FROM (SELECT station FROM members EXCEPT SELECT station FROM scores)"""

ROUTE_STOPS_SQL = with_ctes(STOPS_CTE) + "SELECT segment_id, network, line, pos, station FROM stops"

UNION_NETWORKS_SQL = """SELECT segment_id, reseau AS network, ligne AS line, stops,
  CAST(len(stops) AS INTEGER) AS n_stops FROM route_segments"""

STATION_LINES_SQL = with_ctes(STOPS_CTE) + "SELECT station, lines, n_lines FROM station_lines"

STATION_IDS_SQL = with_ctes(STOPS_CTE) + f"""SELECT station, {hash32_sql('station')} AS station_id
FROM (SELECT DISTINCT station FROM members)"""

GRAPH_VERTICES_SQL = with_ctes(STOPS_CTE, VERTICES_CTE) + "SELECT station_id, station, lines FROM vertices"

GRAPH_EDGES_SQL = with_ctes(EDGES_CTE) + "SELECT * FROM edges_ids"

ATTACH_SCORES_SQL = with_ctes(PREPARED_CTE, SCORES_CTE, STOPS_CTE, VERTICES_CTE) + """SELECT v.station_id, v.station,
  v.lines, coalesce(s.score, 0.0::DOUBLE) AS score FROM vertices v LEFT JOIN scores s USING (station)"""

SCORE_GRAPH_SQL = with_ctes(PREPARED_CTE, SCORES_CTE, STOPS_CTE, VERTICES_CTE, EDGES_CTE) + """SELECT v.station_id,
  v.station, v.lines, coalesce(s.score, 0.0::DOUBLE) AS score,
  CAST(coalesce((SELECT count(*) FROM edges e WHERE e.src = v.station), 0) AS BIGINT) AS out_edges
FROM vertices v LEFT JOIN scores s USING (station)"""

EXPORT_SCORE_NODES_SQL = with_ctes(PREPARED_CTE, SCORES_CTE, STOPS_CTE, VERTICES_CTE) + """SELECT v.station_id AS "Id",
  v.station AS "Label", v.lines AS "Ligne", coalesce(s.score, 0.0::DOUBLE) AS "Pollution_Score"
FROM vertices v LEFT JOIN scores s USING (station)"""

EXPORT_EDGES_SQL = with_ctes(EDGES_CTE) + """SELECT src_id AS "Source", dst_id AS "Target", label AS "Type"
FROM edges_ids"""

STATION_DEGREE_SQL = with_ctes(STOPS_CTE, VERTICES_CTE, EDGES_CTE) + """SELECT v.station,
  CAST((SELECT count(*) FROM edges e WHERE e.src = v.station) AS BIGINT) AS out_edges,
  CAST((SELECT count(DISTINCT e.dst) FROM edges e WHERE e.src = v.station AND e.dst <> v.station) AS BIGINT)
    AS neighbours,
  l.n_lines
FROM vertices v JOIN station_lines l USING (station)"""

LINE_NETWORK_SCORES_SQL = with_ctes(PREPARED_CTE, SCORES_CTE, STOPS_CTE) + """SELECT m.line,
  CAST(count(*) AS BIGINT) AS n_stations,
  CAST(count(*) FILTER (WHERE coalesce(s.score, 0.0) > 0) AS BIGINT) AS n_scored,
  avg(coalesce(s.score, 0.0::DOUBLE)) AS avg_score, max(coalesce(s.score, 0.0::DOUBLE)) AS max_score
FROM members m LEFT JOIN scores s USING (station) GROUP BY m.line"""

STATION_ID_COLLISIONS_SQL = with_ctes(PREPARED_CTE, SCORES_CTE, STOPS_CTE) + f"""SELECT station_id,
  list_sort(list(station)) AS names, CAST(count(*) AS INTEGER) AS n_names
FROM (SELECT station, {hash32_sql('station')} AS station_id
      FROM (SELECT station FROM members UNION SELECT station FROM scores))
GROUP BY station_id HAVING count(*) >= 2"""

_MASKING = (_S.SETS_CTE, _S.LINES_CTE, _S.CLASSIFIED_CTE, _S.READINGS_CTE, _S.FENCES_CTE, _S.MASKED_CTE)

LINE_HOURLY_PROFILE_SQL = with_ctes(*_MASKING, _S.PROFILE_CTE, STOPS_CTE) + """SELECT m.line, p.hour,
  avg(p.avg_index) AS avg_index, CAST(count(*) AS BIGINT) AS n_stations
FROM members m JOIN profile p USING (station) GROUP BY m.line, p.hour"""

CATALOG_VS_MEASURED_SQL = with_ctes(*_MASKING, PREPARED_CTE, SCORES_CTE) + """SELECT i.station,
  s.score AS catalog_score, avg(i.pollution_index) AS mean_index, CAST(count(*) AS BIGINT) AS n_rows
FROM indexed i JOIN scores s USING (station) GROUP BY i.station, s.score"""

_NUMBERS = f"""numbers AS (
  SELECT nom_de_la_station AS station, nom_de_la_ligne AS line, {decimal_comma_sql('stop_lat')} AS lat,
         {decimal_comma_sql('stop_lon')} AS lon, pollution_air AS pollution FROM prepared
)"""

ROW_COUNTS_SQL = with_ctes(
    *_MASKING, _S.COMPLETE_CTE, _S.LAG_CTE, _S.FEATURES_CTE, PREPARED_CTE, _NUMBERS
) + """SELECT 'catalog_distinct_rows' AS metric,
  CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM station_catalog)) AS BIGINT) AS value
UNION ALL SELECT 'clustering_rows', CAST(count(*) AS BIGINT) FROM numbers
  WHERE station IS NOT NULL AND line IS NOT NULL AND lat IS NOT NULL AND NOT isnan(lat)
    AND lon IS NOT NULL AND NOT isnan(lon) AND pollution IS NOT NULL AND NOT isnan(pollution)
UNION ALL SELECT 'complete_rows', CAST(count(*) AS BIGINT) FROM complete
UNION ALL SELECT 'train_rows', CAST(count(*) AS BIGINT) FROM features WHERE split = 'train'
UNION ALL SELECT 'test_rows', CAST(count(*) AS BIGINT) FROM features WHERE split = 'test'"""

LINE_PEAK_HOUR_SQL = with_ctes(*_MASKING, _S.PROFILE_CTE, STOPS_CTE) + """, line_profile AS (
  SELECT m.line, p.hour, avg(p.avg_index) AS avg_index FROM members m JOIN profile p USING (station)
  GROUP BY m.line, p.hour
)
SELECT line, CAST(arg_max(hour, struct_pack(a := avg_index, h := -hour)) AS INTEGER) AS peak_hour,
  max(avg_index) AS peak_index FROM line_profile GROUP BY line"""

_HOURS = ", ".join(f"coalesce(max(CASE WHEN hour = {h} THEN avg_index END), 0.0::DOUBLE) AS P_{h:02d}h" for h in range(24))
_PROFILE_WIDE_CTE = f"""pwide AS (SELECT station, {_HOURS} FROM profile GROUP BY station)"""
_WIDE_COLUMNS = ", ".join(f"coalesce(w.P_{h:02d}h, 0.0::DOUBLE) AS P_{h:02d}h" for h in range(24))

PROFILE_GRAPH_SQL = with_ctes(*_MASKING, _S.PROFILE_CTE, _PROFILE_WIDE_CTE, STOPS_CTE, VERTICES_CTE) + f"""SELECT
  v.station_id, v.station, v.lines, w.station IS NOT NULL AS has_profile, {_WIDE_COLUMNS}
FROM vertices v LEFT JOIN pwide w USING (station)"""

EXPORT_PROFILE_NODES_SQL = with_ctes(*_MASKING, _S.PROFILE_CTE, _PROFILE_WIDE_CTE, STOPS_CTE, VERTICES_CTE) + f"""SELECT
  v.station_id AS "Id", v.station AS "Label", v.lines AS "Ligne", {_WIDE_COLUMNS}
FROM vertices v LEFT JOIN pwide w USING (station)"""

_KEPT = """kept AS (
  SELECT * FROM numbers
  WHERE station IS NOT NULL AND line IS NOT NULL AND lat IS NOT NULL AND NOT isnan(lat)
    AND lon IS NOT NULL AND NOT isnan(lon) AND pollution IS NOT NULL AND NOT isnan(pollution)
),
stats AS (
  SELECT avg(lat) AS m_lat, avg(lon) AS m_lon, avg(pollution) AS m_pollution,
         stddev_samp(lat) AS s_lat, stddev_samp(lon) AS s_lon, stddev_samp(pollution) AS s_pollution FROM kept
)"""


def _z(c: str) -> str:
    return f"CASE WHEN s_{c} IS NULL OR s_{c} = 0 OR isnan(s_{c}) THEN 0.0::DOUBLE ELSE ({c} - m_{c}) / s_{c} END AS z_{c}"


STANDARDIZE_FEATURES_SQL = with_ctes(PREPARED_CTE, _NUMBERS, _KEPT) + f"""SELECT station, line, lat, lon, pollution,
  {_z('lat')}, {_z('lon')}, {_z('pollution')} FROM kept, stats"""

STATION_OVERVIEW_SQL = with_ctes(*_MASKING, _S.PROFILE_CTE, PREPARED_CTE, SCORES_CTE, STOPS_CTE) + f""", particles AS (
  SELECT trim(c.canonical_name) AS station,
    max(coalesce({level_sql('s.niveau_de_pollution_aux_particules')}, 0.0::DOUBLE)) AS score
  FROM station_catalog s JOIN pcanon c ON s.nom_de_la_station = c.name GROUP BY 1
),
measured AS (SELECT station, count(*) AS n, avg(pollution_index) AS mean_index FROM indexed GROUP BY station),
peaks AS (
  SELECT station, arg_max(hour, struct_pack(a := avg_index, h := -hour)) AS peak_hour FROM profile GROUP BY station
),
all_names AS (
  SELECT station FROM station_lines UNION SELECT station FROM scores UNION SELECT station FROM measured
)
SELECT station, lines, coalesce(s.score, 0.0::DOUBLE) AS air_score, coalesce(p.score, 0.0::DOUBLE) AS particle_score,
  CAST(coalesce(n, 0) AS BIGINT) AS n_readings, mean_index, CAST(peak_hour AS INTEGER) AS peak_hour
FROM all_names LEFT JOIN station_lines USING (station) LEFT JOIN scores s USING (station)
  LEFT JOIN particles p USING (station) LEFT JOIN measured USING (station) LEFT JOIN peaks USING (station)
WHERE station <> ''"""
