"""Reference SQL stating what the jobs return, over views named after the stored tables.

Each constant is an independent formulation (plain SQL, runnable in DuckDB) of one job's result;
the tests compare the Spark jobs with them. Nearest-station results are written with
``row_number`` over all same-day pairs, independently of the array form used by the jobs.
"""

# Present means neither NULL nor NaN.
_OK = "({0} IS NOT NULL AND NOT isnan({0}))"
_COMPLETE = " AND ".join(_OK.format(c) for c in
                         ("precipitation", "snowfall", "max_temp", "min_temp"))
_MEASURES = ("precipitation", "snowfall", "snow_depth", "avg_temp", "max_temp", "min_temp",
             "fog", "heavy_fog", "thunder", "sleet", "hail", "glaze_rime", "smoke_haze",
             "high_winds")
_TEMPS = ("avg_temp", "max_temp", "min_temp")
_M = ", ".join(_MEASURES)

_QUALIFIED = f"""
completeness AS (
  SELECT station_name, count(*) AS total_records,
         count(*) FILTER (WHERE {_COMPLETE}) AS complete_records
  FROM station_days WHERE station_name IS NOT NULL GROUP BY station_name),
qualified_names AS (
  SELECT station_name FROM completeness
  WHERE complete_records::DOUBLE / total_records >= 0.9),
qualified AS (
  SELECT s.* FROM station_days s JOIN qualified_names q USING (station_name))"""

_ZERO = ", ".join(f"CASE WHEN {_OK.format(m)} THEN {m} ELSE 0 END AS {m}" for m in _MEASURES)
_CLEAN_ZERO = f"""
filled AS (
  SELECT station_id, station_name, obs_date, latitude, longitude, {_ZERO} FROM qualified),
cleaned AS (
  SELECT station_id, station_name, obs_date, latitude, longitude,
         {", ".join(m if m != "avg_temp" else
                    "CASE WHEN avg_temp = 0 THEN (max_temp + min_temp) / 2 ELSE avg_temp END"
                    " AS avg_temp" for m in _MEASURES)}
  FROM filled)"""

_SENT = ", ".join(
    f"CASE WHEN {_OK.format(m)} THEN {m} ELSE {-99 if m in _TEMPS else 0} END AS {m}"
    for m in _MEASURES)
_CLEAN_SENTINEL = f"""
guarded AS (
  SELECT station_id, station_name, obs_date, latitude, longitude,
         {", ".join(m if m != "avg_temp" else
                    "CASE WHEN NOT " + _OK.format("avg_temp") + " AND " + _OK.format("max_temp")
                    + " AND " + _OK.format("min_temp")
                    + " THEN (max_temp + min_temp) / 2 ELSE avg_temp END AS avg_temp"
                    for m in _MEASURES)}
  FROM qualified),
cleaned AS (
  SELECT station_id, station_name, obs_date, latitude, longitude, {_SENT} FROM guarded)"""


def _dist(lat1, lon1, lat2, lon2):
    return (f"6371 * 2 * asin(sqrt(least(1.0, pow(sin((radians({lat2}) - radians({lat1})) / 2), 2)"
            f" + cos(radians({lat1})) * cos(radians({lat2}))"
            f" * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2))))")


_IN_BOX = ("(c.latitude > 40 AND c.latitude < 41 AND c.longitude > -74.5 AND c.longitude < -73"
           " AND NOT isnan(c.latitude) AND NOT isnan(c.longitude))")
_IN_WINDOW = "(c.crash_date > DATE '2012-12-31' AND c.crash_date < DATE '2024-01-01')"

STATION_COMPLETENESS_SQL = f"""
WITH {_QUALIFIED.split('qualified_names AS')[0].rstrip().rstrip(',')}
SELECT station_name, total_records, complete_records,
       complete_records::DOUBLE / total_records AS completeness
FROM completeness"""

QUALIFIED_STATIONS_SQL = f"""
WITH {_QUALIFIED}
SELECT station_name, completeness,
       CAST(row_number() OVER (ORDER BY completeness DESC, station_name) AS INTEGER) AS rank
FROM (SELECT station_name, complete_records::DOUBLE / total_records AS completeness
      FROM completeness) WHERE completeness >= 0.9"""

KEEP_QUALIFIED_READINGS_SQL = f"""
WITH {_QUALIFIED}
SELECT * FROM qualified"""

CLEAN_READINGS_ZERO_FILL_SQL = f"""
WITH {_QUALIFIED}, {_CLEAN_ZERO}
SELECT * FROM cleaned"""

CLEAN_READINGS_SENTINEL_SQL = f"""
WITH {_QUALIFIED}, {_CLEAN_SENTINEL}
SELECT * FROM cleaned"""

DAILY_WEATHER_MEANS_SQL = f"""
WITH {_QUALIFIED}, {_CLEAN_ZERO}
SELECT obs_date, {", ".join(f"avg({m}) AS {m}" for m in _MEASURES)}
FROM cleaned WHERE obs_date > DATE '2012-12-31' AND obs_date < DATE '2024-01-01'
GROUP BY obs_date"""

DAILY_WEATHER_MEANS_UNBIASED_SQL = f"""
WITH {_QUALIFIED}
SELECT obs_date,
       {", ".join(f"avg(CASE WHEN NOT isnan({m}) THEN {m} END) AS {m}" for m in _MEASURES)},
       count(*) AS reporting_rows
FROM qualified WHERE obs_date > DATE '2012-12-31' AND obs_date < DATE '2024-01-01'
GROUP BY obs_date"""

_NEAREST = f"""
cands AS (
  SELECT DISTINCT station_name, obs_date, latitude, longitude FROM qualified),
in_box AS (
  SELECT row_number() OVER () AS rid, c.* FROM crashes c WHERE {_IN_BOX}),
pairs AS (
  SELECT b.rid, s.station_name, {_dist('b.latitude', 'b.longitude', 's.latitude', 's.longitude')}
         AS distance_km
  FROM in_box b JOIN cands s ON s.obs_date = b.crash_date),
best AS (
  SELECT rid, station_name, distance_km FROM (
    SELECT *, row_number() OVER (PARTITION BY rid ORDER BY distance_km, station_name) AS rn
    FROM pairs) WHERE rn = 1),
matches AS (
  SELECT b.collision_id, b.crash_date, b.latitude, b.longitude,
         x.station_name AS closest_station, x.distance_km
  FROM in_box b LEFT JOIN best x USING (rid))"""

NEAREST_STATION_MATCH_SQL = f"""
WITH {_QUALIFIED}, {_NEAREST}
SELECT * FROM matches"""

STATION_MATCH_COUNTS_SQL = f"""
WITH {_QUALIFIED}, {_NEAREST}
SELECT closest_station AS station_name, count(*) AS crashes,
       count(*)::DOUBLE / sum(count(*)) OVER () AS share, avg(distance_km) AS mean_km
FROM matches WHERE closest_station IS NOT NULL GROUP BY closest_station"""

CRASHES_BEYOND_RADIUS_SQL = f"""
WITH {_QUALIFIED}, {_NEAREST}
SELECT closest_station AS station_name, count(*) AS matched,
       count(*) FILTER (WHERE distance_km > 24.14016) AS beyond, max(distance_km) AS max_km
FROM matches WHERE closest_station IS NOT NULL GROUP BY closest_station"""

_DAY_MEANS = f"""
day_means AS (
  SELECT obs_date, {", ".join(f"avg({m}) AS {m}" for m in _MEASURES)}
  FROM cleaned GROUP BY obs_date)"""

_DEFAULTS = ", ".join(
    f"CASE WHEN src = 'station' THEN st_{m} WHEN src = 'daily_mean' THEN dm_{m} "
    f"WHEN src = 'default' THEN {-99.0 if m in _TEMPS else 0.0} END AS {m}" for m in _MEASURES)


def _enrich_sql(clean: str, mean_window: bool, source: str = "crashes",
                extra: tuple[str, ...] = (), prefix: str = "",
                means_for: str = "c.latitude IS NULL", max_km: float = 1e9) -> str:
    """Enrichment of every row of ``source`` (a table or CTE name) by the nearest station."""
    window = f"{_IN_WINDOW} AND " if mean_window else ""
    more = "".join(f", c.{x}" for x in extra)
    more_out = "".join(f", {x}" for x in extra)
    return f"""
WITH {_QUALIFIED}, {clean}, {_DAY_MEANS}{prefix},
cands AS (SELECT DISTINCT station_name, obs_date, latitude, longitude, {_M} FROM cleaned),
all_rows AS (SELECT row_number() OVER () AS rid, c.* FROM {source} c),
pairs AS (
  SELECT a.rid, s.*, {_dist('a.latitude', 'a.longitude', 's.latitude', 's.longitude')} AS d
  FROM all_rows a JOIN cands s ON s.obs_date = a.crash_date
  WHERE {_IN_BOX.replace('c.', 'a.')}),
best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rid ORDER BY d, station_name,
                                                latitude, longitude, {_M}) AS rn FROM pairs)
  WHERE rn = 1),
ruled AS (
  SELECT c.collision_id, c.crash_date, c.latitude, c.longitude, b.station_name AS closest_station,
         {", ".join(f"b.{m} AS st_{m}" for m in _MEASURES)},
         {", ".join(f"dm.{m} AS dm_{m}" for m in _MEASURES)},
         CASE WHEN b.station_name IS NOT NULL THEN 'station'
              WHEN {window}({means_for}) AND dm.obs_date IS NOT NULL THEN 'daily_mean'
              WHEN {_IN_WINDOW} AND ({_IN_BOX} OR c.latitude IS NULL OR c.latitude = 0)
                THEN 'default'
              ELSE 'none' END AS src, b.d AS distance_km{more}
  FROM all_rows c LEFT JOIN best b ON b.rid = c.rid AND b.d <= {max_km} LEFT JOIN day_means dm
    ON dm.obs_date = c.crash_date),
enriched AS (
  SELECT collision_id, crash_date, latitude, longitude, closest_station, {_DEFAULTS},
         src AS weather_source{more_out}
  FROM ruled)"""


ENRICH_CRASHES_ZERO_FILL_SQL = _enrich_sql(_CLEAN_ZERO, True) + "\nSELECT * FROM enriched"

ENRICH_CRASHES_SENTINEL_SQL = _enrich_sql(_CLEAN_SENTINEL, False) + "\nSELECT * FROM enriched"

ENRICH_WITH_ASSIGNMENT_FILE_SQL = f"""
WITH {_QUALIFIED}, {_CLEAN_ZERO}, {_DAY_MEANS},
assigned AS (
  SELECT collision_id, closest_station FROM (
    SELECT *, row_number() OVER (PARTITION BY collision_id
                                 ORDER BY matched_at DESC, closest_station DESC) AS rn
    FROM station_assignments) WHERE rn = 1),
vals AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY station_name, obs_date
                                              ORDER BY latitude, longitude, {_M}) AS rn
                 FROM cleaned) WHERE rn = 1),
ruled AS (
  SELECT c.collision_id, c.crash_date, c.latitude, c.longitude, a.closest_station,
         {", ".join(f"v.{m} AS st_{m}" for m in _MEASURES)},
         {", ".join(f"dm.{m} AS dm_{m}" for m in _MEASURES)},
         CASE WHEN v.station_name IS NOT NULL THEN 'station'
              WHEN {_IN_WINDOW} AND (c.latitude IS NULL
                   OR ({_IN_BOX} AND a.closest_station IS NULL))
                   AND dm.obs_date IS NOT NULL THEN 'daily_mean'
              WHEN {_IN_WINDOW} AND ({_IN_BOX} OR c.latitude IS NULL OR c.latitude = 0)
                THEN 'default'
              ELSE 'none' END AS src
  FROM crashes c LEFT JOIN assigned a USING (collision_id)
  LEFT JOIN vals v ON v.station_name = a.closest_station AND v.obs_date = c.crash_date
  LEFT JOIN day_means dm ON dm.obs_date = c.crash_date)
SELECT collision_id, crash_date, latitude, longitude, closest_station, {_DEFAULTS},
       src AS weather_source
FROM ruled"""

LATEST_CRASH_VERSIONS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY collision_id ORDER BY updated_at DESC) AS rn
  FROM crashes) WHERE rn = 1"""

DUPLICATE_CRASH_REPORT_SQL = """
WITH per AS (
  SELECT collision_id, count(*) AS row_count, count(DISTINCT updated_at) AS versions,
         min(updated_at) AS first_updated_at, max(updated_at) AS last_updated_at
  FROM crashes GROUP BY collision_id HAVING count(*) >= 2),
dist AS (SELECT collision_id, count(*) AS d FROM (SELECT DISTINCT * FROM crashes)
         GROUP BY collision_id)
SELECT p.collision_id, row_count, versions, row_count - d AS identical_copies,
       first_updated_at, last_updated_at
FROM per p JOIN dist USING (collision_id)"""

LATE_CRASH_ROWS_SQL = """
SELECT CAST(year(crash_date) AS INTEGER) AS year, CAST(month(crash_date) AS INTEGER) AS month,
       count(*) AS total_rows,
       count(*) FILTER (WHERE epoch(updated_at) - epoch(crash_date::TIMESTAMP) > 30 * 86400)
         AS late_rows,
       max(floor((epoch(updated_at) - epoch(crash_date::TIMESTAMP)) / 86400))::BIGINT
         AS max_delay_days
FROM crashes WHERE crash_date IS NOT NULL GROUP BY 1, 2"""

MATCH_INPUT_CRASHES_SQL = f"""
SELECT collision_id, crash_date, latitude, longitude FROM crashes c
WHERE crash_date IS NOT NULL AND {_IN_BOX}"""

VALIDATE_CRASHES_SQL = f"""
SELECT collision_id, updated_at,
       CASE WHEN crash_date IS NULL THEN 'no_date'
            WHEN latitude IS NULL OR isnan(latitude) THEN 'no_latitude'
            WHEN latitude = 0 THEN 'zero_location'
            WHEN longitude IS NULL OR isnan(longitude) THEN 'no_longitude'
            WHEN NOT {_IN_BOX} THEN 'outside_box'
            WHEN NOT {_IN_WINDOW} THEN 'outside_window'
            ELSE 'ok' END AS status
FROM crashes c"""

CRASH_SCOPE_FLAGS_SQL = f"""
WITH {_QUALIFIED}, days AS (SELECT DISTINCT obs_date FROM qualified),
flags AS (
  SELECT c.collision_id, coalesce({_IN_WINDOW}, false) AS in_window,
         coalesce({_IN_BOX}, false) AS in_box,
         coalesce(c.latitude IS NULL OR c.latitude = 0, false) AS missing_location,
         d.obs_date IS NULL AS no_station, c.latitude IS NULL AS lat_null
  FROM crashes c LEFT JOIN days d ON d.obs_date = c.crash_date)
SELECT collision_id, in_window, in_box, missing_location,
       in_window AND (in_box OR missing_location) AS fill_scope, no_station,
       (in_window AND in_box AND no_station) OR lat_null AS impute_scope
FROM flags"""

SCOPED_DEFAULT_FILL_SQL = f"""
SELECT collision_id, crash_date, latitude, longitude,
       {", ".join(f"CASE WHEN s THEN {-99.0 if m in _TEMPS else 0.0} END AS {m}"
                  for m in _MEASURES)}
FROM (SELECT c.*, coalesce({_IN_WINDOW} AND ({_IN_BOX} OR c.latitude IS NULL
                                             OR c.latitude = 0), false) AS s
      FROM crashes c)"""

_LATEST = """
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY collision_id ORDER BY updated_at DESC) AS rn
    FROM crashes) WHERE rn = 1)"""

CRASHES_BY_MONTH_SQL = f"""
WITH {_LATEST}
SELECT CAST(year(crash_date) AS INTEGER) AS year, CAST(month(crash_date) AS INTEGER) AS month,
       count(*) AS crashes, coalesce(sum(persons_injured), 0)::BIGINT AS injured,
       coalesce(sum(persons_killed), 0)::BIGINT AS killed
FROM latest WHERE crash_date IS NOT NULL GROUP BY 1, 2"""

_FOLD = "upper(regexp_replace(regexp_replace({0}, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g'))"

CRASHES_BY_BOROUGH_MONTH_SQL = f"""
WITH {_LATEST}
SELECT CASE WHEN coalesce({_FOLD.format('borough')}, '') = '' THEN 'UNKNOWN'
            ELSE {_FOLD.format('borough')} END AS district,
       CAST(year(crash_date) AS INTEGER) AS year, CAST(month(crash_date) AS INTEGER) AS month,
       count(*) AS crashes
FROM latest WHERE crash_date IS NOT NULL GROUP BY 1, 2, 3"""

TOP_STREETS_SQL = f"""
WITH {_LATEST}, s AS (
  SELECT {_FOLD.format('on_street')} AS street, count(*) AS crashes FROM latest
  WHERE coalesce({_FOLD.format('on_street')}, '') <> '' GROUP BY 1)
SELECT street, crashes,
       CAST(row_number() OVER (ORDER BY crashes DESC, street) AS INTEGER) AS rank
FROM s ORDER BY crashes DESC, street LIMIT 20"""

CRASH_HEATMAP_GRID_SQL = f"""
WITH {_LATEST}
SELECT CAST(year(crash_date) AS INTEGER) AS year, CAST(floor(latitude * 100) AS INTEGER) AS cell_lat,
       CAST(floor(longitude * 100) AS INTEGER) AS cell_lon, count(*) AS crashes
FROM latest c WHERE crash_date IS NOT NULL AND {_IN_BOX} GROUP BY 1, 2, 3"""

STATION_REPORTING_SPAN_SQL = """
SELECT station_name, min(obs_date) AS first_date, max(obs_date) AS last_date,
       count(DISTINCT obs_date) AS days_reported,
       (max(obs_date) - min(obs_date) + 1)::BIGINT AS span_days,
       count(DISTINCT obs_date)::DOUBLE / (max(obs_date) - min(obs_date) + 1) AS coverage
FROM station_days WHERE station_name IS NOT NULL GROUP BY station_name"""

STATION_LOCATIONS_SQL = """
SELECT station_id, latitude, longitude, min(obs_date) AS first_date, max(obs_date) AS last_date,
       count(*) AS row_count, count(*) OVER (PARTITION BY station_id) AS positions
FROM station_days GROUP BY station_id, latitude, longitude"""

STATION_COMPLETENESS_BY_YEAR_SQL = f"""
SELECT station_name, CAST(year(obs_date) AS INTEGER) AS year, count(*) AS total_records,
       count(*) FILTER (WHERE {_COMPLETE}) AS complete_records,
       (count(*) FILTER (WHERE {_COMPLETE}))::DOUBLE / count(*) AS completeness
FROM station_days WHERE station_name IS NOT NULL GROUP BY 1, 2"""

DUPLICATE_STATION_DAYS_SQL = """
WITH per_row AS (SELECT *, count(*) AS n FROM station_days GROUP BY ALL)
SELECT station_id, obs_date, sum(n)::BIGINT AS row_count, count(*) AS distinct_rows,
       count(*) = 1 AS identical
FROM per_row GROUP BY station_id, obs_date HAVING sum(n) >= 2"""

DAILY_REPORTING_STATIONS_SQL = f"""
WITH {_QUALIFIED},
cal AS (SELECT CAST(d AS DATE) AS obs_date
        FROM range(DATE '2013-01-01', DATE '2024-01-01', INTERVAL 1 DAY) t(d)),
st AS (SELECT obs_date, count(DISTINCT station_name) AS stations FROM qualified GROUP BY 1),
cr AS (SELECT crash_date AS obs_date, count(*) AS crash_rows FROM crashes GROUP BY 1)
SELECT obs_date, coalesce(stations, 0) AS stations, coalesce(crash_rows, 0) AS crash_rows
FROM cal LEFT JOIN st USING (obs_date) LEFT JOIN cr USING (obs_date)"""

APPLY_STATION_ASSIGNMENTS_SQL = """
WITH assigned AS (
  SELECT collision_id, closest_station FROM (
    SELECT *, row_number() OVER (PARTITION BY collision_id
                                 ORDER BY matched_at DESC, closest_station DESC) AS rn
    FROM station_assignments) WHERE rn = 1)
SELECT c.collision_id, c.updated_at, a.closest_station
FROM crashes c LEFT JOIN assigned a USING (collision_id)"""

ASSIGNMENT_ORPHANS_SQL = """
SELECT a.collision_id, a.closest_station, a.matched_at,
       CASE WHEN a.collision_id NOT IN (SELECT collision_id FROM crashes
                                        WHERE collision_id IS NOT NULL) THEN 'unknown_crash'
            WHEN a.closest_station IS NOT NULL AND a.closest_station NOT IN (
                 SELECT station_name FROM station_days WHERE station_name IS NOT NULL)
              THEN 'unknown_station' END AS problem
FROM station_assignments a WHERE problem IS NOT NULL"""

STATION_NAME_VARIANTS_SQL = f"""
WITH n AS (
  SELECT station_name, {_FOLD.format('station_name')} AS folded_name, count(*) AS row_count,
         count(DISTINCT station_id) AS station_ids
  FROM station_days WHERE station_name IS NOT NULL GROUP BY station_name)
SELECT folded_name, station_name, row_count, station_ids FROM n
WHERE folded_name IN (SELECT folded_name FROM n GROUP BY 1 HAVING count(*) >= 2)"""

QUERIES = {
    "station_completeness": STATION_COMPLETENESS_SQL,
    "qualified_stations": QUALIFIED_STATIONS_SQL,
    "keep_qualified_readings": KEEP_QUALIFIED_READINGS_SQL,
    "clean_readings_zero_fill": CLEAN_READINGS_ZERO_FILL_SQL,
    "clean_readings_sentinel": CLEAN_READINGS_SENTINEL_SQL,
    "daily_weather_means": DAILY_WEATHER_MEANS_SQL,
    "daily_weather_means_unbiased": DAILY_WEATHER_MEANS_UNBIASED_SQL,
    "nearest_station_match": NEAREST_STATION_MATCH_SQL,
    "station_match_counts": STATION_MATCH_COUNTS_SQL,
    "crashes_beyond_radius": CRASHES_BEYOND_RADIUS_SQL,
    "enrich_crashes_zero_fill": ENRICH_CRASHES_ZERO_FILL_SQL,
    "enrich_crashes_sentinel": ENRICH_CRASHES_SENTINEL_SQL,
    "enrich_with_assignment_file": ENRICH_WITH_ASSIGNMENT_FILE_SQL,
    "crashes_by_month": CRASHES_BY_MONTH_SQL,
    "crashes_by_borough_month": CRASHES_BY_BOROUGH_MONTH_SQL,
    "top_streets": TOP_STREETS_SQL,
    "crash_heatmap_grid": CRASH_HEATMAP_GRID_SQL,
    "station_reporting_span": STATION_REPORTING_SPAN_SQL,
    "station_locations": STATION_LOCATIONS_SQL,
    "station_completeness_by_year": STATION_COMPLETENESS_BY_YEAR_SQL,
    "duplicate_station_days": DUPLICATE_STATION_DAYS_SQL,
    "daily_reporting_stations": DAILY_REPORTING_STATIONS_SQL,
    "apply_station_assignments": APPLY_STATION_ASSIGNMENTS_SQL,
    "assignment_orphans": ASSIGNMENT_ORPHANS_SQL,
    "station_name_variants": STATION_NAME_VARIANTS_SQL,
}

_ENRICHED_LATEST = _enrich_sql(
    _CLEAN_ZERO, True, source="latest",
    extra=("persons_injured", "persons_killed", "contributing_factors"), prefix="," + _LATEST)

ENRICH_LATEST_CRASHES_SQL = _ENRICHED_LATEST + """
SELECT * EXCLUDE (persons_injured, persons_killed, contributing_factors) FROM enriched"""

COVERAGE_REPORT_SQL = _ENRICHED_LATEST + """
SELECT weather_source, count(*) AS crashes, count(*)::DOUBLE / sum(count(*)) OVER () AS share
FROM enriched GROUP BY weather_source"""

_CONDITIONS = [m for m in _MEASURES if m not in _TEMPS]
_COND_ROWS = " UNION ALL ".join(
    f"SELECT '{m}' AS condition, coalesce({m} > 0, false) AS present, persons_injured, "
    f"persons_killed FROM w" for m in _CONDITIONS)

CRASHES_BY_CONDITION_SQL = _ENRICHED_LATEST + f"""
, w AS (SELECT * FROM enriched WHERE weather_source = 'station'), r AS ({_COND_ROWS})
SELECT condition, count(*) FILTER (WHERE present) AS with_condition,
       count(*) FILTER (WHERE NOT present) AS without_condition,
       (count(*) FILTER (WHERE present))::DOUBLE / count(*) AS share
FROM r GROUP BY condition"""

INJURIES_BY_CONDITION_SQL = _ENRICHED_LATEST + f"""
, w AS (SELECT * FROM enriched WHERE weather_source IN ('station', 'daily_mean')),
r AS ({_COND_ROWS})
SELECT condition, present, count(*) AS crashes,
       coalesce(sum(persons_injured), 0)::BIGINT AS injured,
       coalesce(sum(persons_killed), 0)::BIGINT AS killed,
       coalesce(sum(persons_injured), 0)::DOUBLE / count(*) AS injury_rate
FROM r GROUP BY condition, present"""

CRASHES_BY_TEMPERATURE_BAND_SQL = _ENRICHED_LATEST + """
SELECT CAST(floor(avg_temp / 10) * 10 AS INTEGER) AS band_low, count(*) AS crashes,
       coalesce(sum(persons_injured), 0)::BIGINT AS injured
FROM enriched WHERE weather_source IN ('station', 'daily_mean') GROUP BY 1"""

FACTORS_BY_PRECIPITATION_SQL = _ENRICHED_LATEST + f"""
, e AS (SELECT coalesce(precipitation > 0, false) AS wet, unnest(contributing_factors) AS f
        FROM enriched WHERE weather_source IN ('station', 'daily_mean'))
SELECT {_FOLD.format('f')} AS factor, wet, count(*) AS entries
FROM e WHERE f IS NOT NULL GROUP BY 1, 2"""

_CAL = """
cal AS (SELECT CAST(d AS DATE) AS day
        FROM range(DATE '2013-01-01', DATE '2024-01-01', INTERVAL 1 DAY) t(d))"""

DAILY_CRASH_WEATHER_SQL = f"""
WITH {_QUALIFIED}, {_CLEAN_ZERO}, {_LATEST}, {_CAL},
m AS (SELECT obs_date AS day, avg(precipitation) AS precipitation, avg(snowfall) AS snowfall,
             avg(avg_temp) AS avg_temp, avg(max_temp) AS max_temp, avg(min_temp) AS min_temp
      FROM cleaned GROUP BY 1),
n AS (SELECT crash_date AS day, count(*) AS crashes FROM latest GROUP BY 1)
SELECT day, coalesce(crashes, 0) AS crashes, precipitation, snowfall, avg_temp, max_temp,
       min_temp
FROM cal LEFT JOIN n USING (day) LEFT JOIN m USING (day)"""

_RATIO_CONDS = ("precipitation", "snowfall", "fog", "thunder", "sleet", "high_winds")

WET_DAY_CRASH_RATIO_SQL = f"""
WITH {_QUALIFIED}, {_CLEAN_ZERO}, {_LATEST},
m AS (SELECT obs_date AS day, {", ".join(f"avg({c}) AS {c}" for c in _RATIO_CONDS)}
      FROM cleaned WHERE obs_date > DATE '2012-12-31' AND obs_date < DATE '2024-01-01'
      GROUP BY 1),
n AS (SELECT crash_date AS day, count(*) AS crashes FROM latest GROUP BY 1),
s AS (SELECT m.*, coalesce(n.crashes, 0) AS crashes FROM m LEFT JOIN n USING (day)),
r AS ({" UNION ALL ".join(f"SELECT '{c}' AS condition, {c} > 0 AS present, crashes FROM s"
                          for c in _RATIO_CONDS)})
SELECT condition, present, count(*) AS days, sum(crashes)::BIGINT AS crashes,
       sum(crashes)::DOUBLE / count(*) AS per_day
FROM r GROUP BY condition, present"""

MONTH_OF_YEAR_PROFILE_SQL = f"""
WITH {_LATEST}, {_CAL},
d AS (SELECT CAST(month(day) AS INTEGER) AS month, CAST(count(*) AS INTEGER) AS days
      FROM cal GROUP BY 1),
c AS (SELECT CAST(month(crash_date) AS INTEGER) AS month, count(*) AS crashes FROM latest
      WHERE crash_date BETWEEN DATE '2013-01-01' AND DATE '2023-12-31' GROUP BY 1)
SELECT month, coalesce(crashes, 0) AS crashes, days, coalesce(crashes, 0)::DOUBLE / days AS per_day
FROM d LEFT JOIN c USING (month)"""

HOUR_OF_WEEK_PROFILE_SQL = f"""
WITH {_LATEST},
h AS (SELECT CAST(isodow(crash_date) AS INTEGER) AS weekday,
             TRY_CAST(regexp_extract(crash_time, '^(\\d{{1,2}}):\\d{{2}}$', 1) AS INTEGER) AS hour
      FROM latest WHERE crash_date IS NOT NULL)
SELECT weekday, hour, count(*) AS crashes FROM h WHERE hour BETWEEN 0 AND 23 GROUP BY 1, 2"""

VEHICLE_TYPE_COUNTS_SQL = f"""
WITH {_LATEST},
e AS (SELECT collision_id, {_FOLD.format('v')} AS vehicle_type
      FROM (SELECT collision_id, unnest(vehicle_types) AS v FROM latest) WHERE v IS NOT NULL)
SELECT vehicle_type, count(*) AS vehicles, count(DISTINCT collision_id) AS crashes
FROM e WHERE vehicle_type <> '' GROUP BY 1"""

SAME_DAY_CANDIDATES_SQL = f"""
WITH {_QUALIFIED},
cands AS (SELECT DISTINCT station_name, obs_date, latitude, longitude FROM qualified)
SELECT c.collision_id, c.crash_date, s.station_name,
       {_dist('c.latitude', 'c.longitude', 's.latitude', 's.longitude')} AS distance_km
FROM crashes c JOIN cands s ON s.obs_date = c.crash_date
WHERE c.crash_date IS NOT NULL AND {_IN_BOX}"""

IMPUTE_DAILY_MEANS_SQL = f"""
WITH {_QUALIFIED}, {_CLEAN_ZERO},
days AS (SELECT DISTINCT obs_date FROM qualified),
means AS (SELECT obs_date, {", ".join(f"avg({m}) AS {m}" for m in _MEASURES)} FROM cleaned
          WHERE obs_date > DATE '2012-12-31' AND obs_date < DATE '2024-01-01' GROUP BY 1),
f AS (SELECT c.collision_id, c.crash_date,
             (c.latitude IS NULL OR (coalesce({_IN_WINDOW}, false) AND {_IN_BOX}
                                     AND d.obs_date IS NULL)) AND m.obs_date IS NOT NULL AS hit,
             {", ".join(f"m.{x} AS m_{x}" for x in _MEASURES)}
      FROM crashes c LEFT JOIN days d ON d.obs_date = c.crash_date
      LEFT JOIN means m ON m.obs_date = c.crash_date)
SELECT collision_id, crash_date, {", ".join(f"CASE WHEN hit THEN m_{x} END AS {x}"
                                          for x in _MEASURES)}, coalesce(hit, false) AS imputed
FROM f"""

NEEDED_WEATHER_DATES_SQL = f"""
WITH {_QUALIFIED},
days AS (SELECT DISTINCT obs_date FROM qualified),
needed AS (SELECT DISTINCT c.crash_date AS obs_date FROM crashes c
           LEFT JOIN days d ON d.obs_date = c.crash_date
           WHERE c.crash_date IS NOT NULL AND (c.latitude IS NULL OR (
                 coalesce({_IN_WINDOW}, false) AND {_IN_BOX} AND d.obs_date IS NULL)))
SELECT q.* FROM qualified q WHERE q.obs_date IN (SELECT obs_date FROM needed)"""

_ASSIGNED = """
assigned AS (
  SELECT collision_id, closest_station FROM (
    SELECT *, row_number() OVER (PARTITION BY collision_id
                                 ORDER BY matched_at DESC, closest_station DESC) AS rn
    FROM station_assignments) WHERE rn = 1)"""

ATTACH_STATION_WEATHER_SQL = f"""
WITH {_QUALIFIED}, {_CLEAN_ZERO}, {_ASSIGNED},
vals AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY station_name, obs_date
                                              ORDER BY latitude, longitude, {_M}) AS rn
                 FROM cleaned) WHERE rn = 1)
SELECT c.collision_id, c.crash_date, a.closest_station, {", ".join(f"v.{m}" for m in _MEASURES)},
       v.station_name IS NOT NULL AS has_reading
FROM crashes c LEFT JOIN assigned a USING (collision_id)
LEFT JOIN vals v ON v.station_name = a.closest_station AND v.obs_date = c.crash_date"""

AUDIT_STATION_ASSIGNMENTS_SQL = f"""
WITH {_QUALIFIED}, {_ASSIGNED},
cands AS (SELECT DISTINCT station_name, obs_date, latitude, longitude FROM qualified),
rows_ AS (SELECT row_number() OVER () AS rid, c.*, a.closest_station AS assigned_station
          FROM crashes c JOIN assigned a USING (collision_id)),
pairs AS (
  SELECT r.rid, s.station_name, {_dist('r.latitude', 'r.longitude', 's.latitude', 's.longitude')}
         AS d
  FROM rows_ r JOIN cands s ON s.obs_date = r.crash_date
  WHERE {_IN_BOX.replace('c.', 'r.')}),
best AS (SELECT rid, station_name FROM (
  SELECT *, row_number() OVER (PARTITION BY rid ORDER BY d, station_name) AS rn FROM pairs)
  WHERE rn = 1)
SELECT r.collision_id, r.assigned_station, b.station_name AS nearest_station,
       CASE WHEN r.assigned_station IS NULL THEN 'none_assigned'
            WHEN r.assigned_station = b.station_name THEN 'nearest'
            WHEN NOT EXISTS (SELECT 1 FROM qualified q WHERE q.station_name = r.assigned_station
                             AND q.obs_date = r.crash_date) THEN 'not_reporting'
            ELSE 'farther' END AS verdict
FROM rows_ r LEFT JOIN best b USING (rid)"""

STATION_DAY_GAPS_SQL = f"""
WITH {_QUALIFIED},
d AS (SELECT DISTINCT station_name, obs_date FROM qualified),
g AS (SELECT station_name, obs_date,
             lag(obs_date) OVER (PARTITION BY station_name ORDER BY obs_date) AS prev FROM d)
SELECT station_name, prev + 1 AS gap_start, obs_date - 1 AS gap_end,
       CAST(obs_date - prev - 1 AS INTEGER) AS days
FROM g WHERE prev IS NOT NULL AND obs_date - prev - 1 >= 7"""

FLAG_READING_ANOMALIES_SQL = " UNION ALL ".join(
    [f"SELECT station_id, station_name, obs_date, 'nan_value' AS anomaly, '{m}' AS measure "
     f"FROM station_days WHERE isnan({m} + 0)" for m in _MEASURES]
    + ["SELECT station_id, station_name, obs_date, 'no_name', NULL FROM station_days "
       "WHERE station_name IS NULL",
       "SELECT station_id, station_name, obs_date, 'zero_avg_temp', 'avg_temp' "
       "FROM station_days WHERE avg_temp = 0",
       "SELECT station_id, station_name, obs_date, 'min_above_max', NULL FROM station_days "
       "WHERE min_temp > max_temp"]
    + [f"SELECT station_id, station_name, obs_date, 'negative_amount', '{m}' "
       f"FROM station_days WHERE {m} < 0" for m in ("precipitation", "snowfall", "snow_depth")])

DEDUPE_STATION_DAYS_SQL = "SELECT DISTINCT * FROM station_days"

NEAREST_STATION_PER_MEASURE_SQL = f"""
WITH {_QUALIFIED},
crash_rows AS (SELECT row_number() OVER () AS rid, c.collision_id, c.crash_date, c.latitude,
                      c.longitude FROM crashes c
               WHERE c.crash_date IS NOT NULL AND {_IN_BOX}),
measures AS (SELECT unnest([{", ".join(f"'{m}'" for m in _MEASURES)}]) AS measure),
vals AS (
  {" UNION ALL ".join(f"SELECT station_name, obs_date, latitude, longitude, '{m}' AS measure, "
                      f"{m} AS value FROM qualified WHERE {_OK.format(m)}" for m in _MEASURES)}),
pairs AS (
  SELECT r.rid, v.measure, v.station_name, v.value,
         {_dist('r.latitude', 'r.longitude', 'v.latitude', 'v.longitude')} AS d
  FROM crash_rows r JOIN vals v ON v.obs_date = r.crash_date),
best AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY rid, measure
                               ORDER BY d, station_name, value) AS rn FROM pairs) WHERE rn = 1)
SELECT r.collision_id, m.measure, b.station_name, b.value, b.d AS distance_km
FROM crash_rows r CROSS JOIN measures m
LEFT JOIN best b ON b.rid = r.rid AND b.measure = m.measure"""

QUERIES.update({
    "enrich_latest_crashes": ENRICH_LATEST_CRASHES_SQL,
    "coverage_report": COVERAGE_REPORT_SQL,
    "crashes_by_condition": CRASHES_BY_CONDITION_SQL,
    "injuries_by_condition": INJURIES_BY_CONDITION_SQL,
    "crashes_by_temperature_band": CRASHES_BY_TEMPERATURE_BAND_SQL,
    "factors_by_precipitation": FACTORS_BY_PRECIPITATION_SQL,
    "daily_crash_weather": DAILY_CRASH_WEATHER_SQL,
    "wet_day_crash_ratio": WET_DAY_CRASH_RATIO_SQL,
    "month_of_year_profile": MONTH_OF_YEAR_PROFILE_SQL,
    "hour_of_week_profile": HOUR_OF_WEEK_PROFILE_SQL,
    "vehicle_type_counts": VEHICLE_TYPE_COUNTS_SQL,
    "same_day_candidates": SAME_DAY_CANDIDATES_SQL,
    "impute_daily_means": IMPUTE_DAILY_MEANS_SQL,
    "needed_weather_dates": NEEDED_WEATHER_DATES_SQL,
    "attach_station_weather": ATTACH_STATION_WEATHER_SQL,
    "audit_station_assignments": AUDIT_STATION_ASSIGNMENTS_SQL,
    "station_day_gaps": STATION_DAY_GAPS_SQL,
    "flag_reading_anomalies": FLAG_READING_ANOMALIES_SQL,
    "dedupe_station_days": DEDUPE_STATION_DAYS_SQL,
    "nearest_station_per_measure": NEAREST_STATION_PER_MEASURE_SQL,
})

FALLBACK_STATION_MATCHES_SQL = f"""
WITH {_QUALIFIED},
home AS (SELECT station_name, arg_max(latitude, (obs_date, latitude, longitude)) AS latitude,
                arg_max(longitude, (obs_date, latitude, longitude)) AS longitude
         FROM qualified GROUP BY station_name),
cands AS (SELECT DISTINCT station_name, obs_date, latitude, longitude FROM qualified),
rows_ AS (SELECT row_number() OVER () AS rid, c.* FROM crashes c
          WHERE c.crash_date IS NOT NULL AND {_IN_BOX}),
h AS (SELECT * FROM (
        SELECT r.rid, s.station_name,
               {_dist('r.latitude', 'r.longitude', 's.latitude', 's.longitude')} AS d,
               row_number() OVER (PARTITION BY r.rid ORDER BY d, s.station_name) AS rn
        FROM rows_ r CROSS JOIN home s) WHERE rn = 1),
u AS (SELECT * FROM (
        SELECT r.rid, s.station_name,
               {_dist('r.latitude', 'r.longitude', 's.latitude', 's.longitude')} AS d,
               row_number() OVER (PARTITION BY r.rid ORDER BY d, s.station_name) AS rn
        FROM rows_ r JOIN cands s ON s.obs_date = r.crash_date) WHERE rn = 1)
SELECT r.collision_id, r.crash_date, h.station_name AS nearest_station, h.d AS nearest_km,
       u.station_name AS used_station, u.d AS used_km, u.d - h.d AS extra_km
FROM rows_ r JOIN h USING (rid) LEFT JOIN u USING (rid)
WHERE u.station_name IS NULL OR u.station_name <> h.station_name"""

QUERIES["fallback_station_matches"] = FALLBACK_STATION_MATCHES_SQL

ENRICH_DISTANCE_CAPPED_SQL = _enrich_sql(
    _CLEAN_ZERO, True, means_for=f"c.latitude IS NULL OR {_IN_BOX}", max_km=24.14016) + f"""
SELECT collision_id, crash_date, latitude, longitude, closest_station, distance_km, {_DEFAULTS},
       src AS weather_source FROM ruled"""

ENRICH_FAULTY_LOCATIONS_SQL = _enrich_sql(
    _CLEAN_ZERO, True, means_for=f"({_IN_BOX}) IS NOT TRUE") + "\nSELECT * FROM enriched"

STATION_READING_STALENESS_SQL = f"""
WITH {_QUALIFIED}, {_NEAREST},
days AS (SELECT DISTINCT crash_date FROM crashes WHERE crash_date IS NOT NULL),
reports AS (SELECT DISTINCT station_name, obs_date FROM qualified),
served AS (SELECT closest_station, crash_date, count(*) AS n FROM matches GROUP BY 1, 2)
SELECT s.station_name, d.crash_date, r.obs_date AS last_report,
       CAST(d.crash_date - r.obs_date AS INTEGER) AS days_since,
       today.obs_date IS NOT NULL AS reported, coalesce(served.n, 0) AS matches
FROM (SELECT DISTINCT station_name FROM qualified) s CROSS JOIN days d
ASOF LEFT JOIN reports r ON r.station_name = s.station_name AND d.crash_date > r.obs_date
LEFT JOIN reports today ON today.station_name = s.station_name AND today.obs_date = d.crash_date
LEFT JOIN served ON served.closest_station = s.station_name AND served.crash_date = d.crash_date"""

_TESTED = ("precipitation", "snowfall", "snow_depth", "avg_temp", "max_temp", "min_temp")

SKIPPED_STATION_ERROR_SQL = f"""
WITH {_QUALIFIED}, {_CLEAN_ZERO}, {_DAY_MEANS},
tested AS (
  SELECT row_number() OVER () AS rid, c.* FROM (SELECT *, obs_date AS crash_date FROM station_days) c
  WHERE station_name IS NOT NULL AND station_name NOT IN (SELECT station_name FROM qualified_names)
    AND {_IN_BOX} AND {_IN_WINDOW}),
best AS (
  SELECT * FROM (
    SELECT t.rid, s.station_name, s.obs_date,
           {_dist('t.latitude', 't.longitude', 's.latitude', 's.longitude')} AS d,
           row_number() OVER (PARTITION BY t.rid ORDER BY d, s.station_name) AS rn
    FROM tested t JOIN cleaned s ON s.obs_date = t.obs_date) WHERE rn = 1),
given AS (SELECT station_name, obs_date, {", ".join(f"avg({m}) AS {m}" for m in _TESTED)}
          FROM cleaned GROUP BY 1, 2),
errors AS ({" UNION ALL ".join(f"""
  SELECT '{m}' AS measure, b.d, abs(t.{m} - g.{m}) AS e, abs(t.{m} - dm.{m}) AS me
  FROM tested t JOIN best b USING (rid)
  JOIN given g ON g.station_name = b.station_name AND g.obs_date = b.obs_date
  JOIN day_means dm ON dm.obs_date = t.obs_date
  WHERE {_OK.format(f"t.{m}")}{" AND t.avg_temp != 0" if m == "avg_temp" else ""}""" for m in _TESTED)})
SELECT measure, CASE WHEN d <= 16.09344 THEN 'to 10 miles' WHEN d <= 24.14016 THEN '10 to 15 miles'
                     ELSE 'over 15 miles' END AS band,
       count(*) AS readings, avg(e) AS station_error, avg(me) AS mean_error
FROM errors GROUP BY 1, 2"""

QUERIES.update({
    "enrich_distance_capped": ENRICH_DISTANCE_CAPPED_SQL,
    "enrich_faulty_locations": ENRICH_FAULTY_LOCATIONS_SQL,
    "station_reading_staleness": STATION_READING_STALENESS_SQL,
    "skipped_station_error": SKIPPED_STATION_ERROR_SQL,
})


_NEIGHBOUR_DIFFERENCES = f"""
points AS (
  SELECT DISTINCT station_name, obs_date, latitude, longitude, measure, value
  FROM (SELECT *, 'max_temp' AS measure, max_temp AS value FROM station_days
        UNION ALL SELECT *, 'min_temp', min_temp FROM station_days)
  WHERE station_name IS NOT NULL AND {_OK.format('value')}),
differences AS (
  SELECT p.station_name, p.obs_date, p.measure, p.value, count(*) AS neighbours,
         p.value - median(o.value) AS difference
  FROM points p JOIN points o ON o.obs_date = p.obs_date AND o.measure = p.measure
   AND o.station_name != p.station_name
   AND {_dist('p.latitude', 'p.longitude', 'o.latitude', 'o.longitude')} <= 50
  GROUP BY p.station_name, p.obs_date, p.measure, p.latitude, p.longitude, p.value HAVING count(*) >= 3)"""

NEIGHBOUR_READING_OUTLIERS_SQL = f"""
WITH {_NEIGHBOUR_DIFFERENCES},
centred AS (
  SELECT d.*, abs(difference - centre) AS away
  FROM differences d
  JOIN (SELECT station_name, measure, median(difference) AS centre FROM differences GROUP BY ALL)
  USING (station_name, measure)),
scored AS (
  SELECT c.*, 0.6745 * away / spread AS score
  FROM centred c JOIN (SELECT station_name, measure, median(away) AS spread FROM centred GROUP BY ALL)
  USING (station_name, measure) WHERE spread > 1e-9)
SELECT station_name, obs_date, measure, value, neighbours, difference, score FROM scored WHERE score > 3.5"""

# Both parts of every split, with their own means of the standardised values.
STATION_LEVEL_SHIFTS_SQL = f"""
WITH {_NEIGHBOUR_DIFFERENCES},
daily AS (
  SELECT station_name, measure, obs_date, avg(difference) AS d FROM differences GROUP BY ALL),
z AS (
  SELECT *, (d - avg(d) OVER s) / nullif(stddev_samp(d) OVER s, 0) AS z, count(*) OVER s AS days
  FROM daily WINDOW s AS (PARTITION BY station_name, measure)
  QUALIFY max(d) OVER s - min(d) OVER s > 1e-9),
splits AS (
  SELECT station_name, measure, days, obs_date AS shift_date, avg(d) OVER rest - avg(d) OVER before AS shift,
         count(*) OVER before * pow(avg(z) OVER before, 2) + count(*) OVER rest * pow(avg(z) OVER rest, 2) AS score,
         count(*) OVER before AS i
  FROM z WINDOW
    before AS (PARTITION BY station_name, measure ORDER BY obs_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
    rest AS (PARTITION BY station_name, measure ORDER BY obs_date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)),
best AS (
  SELECT *, max(score) OVER (PARTITION BY station_name, measure) AS statistic FROM splits WHERE i > 0)
SELECT station_name, measure, days, shift_date, shift, statistic FROM best WHERE score >= statistic - 1e-9
QUALIFY row_number() OVER (PARTITION BY station_name, measure ORDER BY shift_date) = 1"""

_STREET = r"upper(regexp_replace(trim(on_street, E' \t\n\r\f\x0B'), '\s+', ' ', 'g'))"
_LATEST = """
latest AS (
  SELECT * FROM crashes QUALIFY row_number() OVER (PARTITION BY collision_id ORDER BY updated_at DESC) = 1)"""

MISSPELT_STREET_NAMES_SQL = f"""
WITH RECURSIVE {_LATEST},
streets AS (
  SELECT street, count(*) AS crashes, string_split(street, ' ') AS words
  FROM (SELECT {_STREET} AS street FROM latest) WHERE street != '' GROUP BY street),
compared AS (
  SELECT a.street, b.street AS other, b.crashes,
         list_filter(list_zip(a.words, b.words), lambda p: p[1] != p[2]) AS differing
  FROM streets a JOIN streets b ON len(a.words) = len(b.words) AND b.crashes >= 10 * a.crashes),
links AS (
  SELECT street, other FROM (SELECT *, differing[1][1] AS v, differing[1][2] AS w FROM compared WHERE len(differing) = 1)
  WHERE length(v) >= 5 AND length(w) >= 5 AND NOT regexp_matches(v || w, '[0-9]') AND damerau_levenshtein(v, w) = 1
  QUALIFY row_number() OVER (PARTITION BY street ORDER BY crashes DESC, other) = 1),
followed AS (
  SELECT street, street AS reached FROM streets
  UNION ALL SELECT f.street, l.other FROM followed f JOIN links l ON l.street = f.reached),
named AS (
  SELECT street, reached AS street_group FROM followed WHERE reached NOT IN (SELECT street FROM links))
SELECT street, crashes, street_group, CAST(sum(crashes) OVER (PARTITION BY street_group) AS BIGINT) AS group_crashes
FROM named JOIN streets USING (street)"""

SECONDARY_CRASHES_SQL = f"""
WITH RECURSIVE {_LATEST},
located AS (
  SELECT collision_id, latitude, longitude, {_STREET} AS street,
         crash_date + CAST(lpad(crash_time, 5, '0') || ':00' AS TIME) AS moment
  FROM latest c WHERE {_IN_BOX} AND regexp_full_match(crash_time, '([01]?[0-9]|2[0-3]):[0-5][0-9]')),
links AS (
  SELECT b.collision_id, a.collision_id AS primary_id,
         CAST(date_diff('minute', a.moment, b.moment) AS INTEGER) AS minutes_after,
         {_dist('a.latitude', 'a.longitude', 'b.latitude', 'b.longitude')} AS distance_km
  FROM located a JOIN located b ON a.street = b.street AND a.street != ''
   AND b.moment > a.moment AND b.moment <= a.moment + INTERVAL 60 MINUTE
  WHERE distance_km <= 1.609344
  QUALIFY row_number() OVER (PARTITION BY b.collision_id
                             ORDER BY minutes_after, distance_km, a.collision_id) = 1),
followed AS (
  SELECT collision_id, primary_id AS reached FROM links
  UNION ALL SELECT f.collision_id, l.primary_id FROM followed f JOIN links l ON l.collision_id = f.reached)
SELECT l.*, f.reached AS first_id FROM links l JOIN followed f USING (collision_id)
WHERE f.reached NOT IN (SELECT collision_id FROM links)"""

QUERIES.update({
    "neighbour_reading_outliers": NEIGHBOUR_READING_OUTLIERS_SQL,
    "station_level_shifts": STATION_LEVEL_SHIFTS_SQL,
})

SNOW_EPISODE_CRASHES_SQL = f"""
WITH {_QUALIFIED}, {_CLEAN_ZERO}, {_LATEST},
days AS (
  SELECT obs_date, avg(snowfall) AS snowfall,
         (SELECT count(*) FROM latest WHERE crash_date = obs_date) AS crashes
  FROM cleaned WHERE obs_date BETWEEN DATE '2013-01-01' AND DATE '2023-12-31' GROUP BY obs_date),
snow AS (
  SELECT *, (SELECT avg(o.crashes) FROM days o WHERE o.snowfall = 0
             AND abs(date_diff('day', o.obs_date, s.obs_date)) IN (7, 14, 21, 28)) AS usual,
         obs_date NOT IN (SELECT obs_date + 1 FROM days WHERE snowfall > 0) AS begins
  FROM days s WHERE snowfall > 0),
runs AS (SELECT *, count(*) FILTER (WHERE begins) OVER (ORDER BY obs_date) AS run FROM snow)
SELECT min(obs_date) AS first_day, max(obs_date) AS last_day, count(*) AS days, sum(snowfall) AS snowfall,
       CAST(sum(crashes) AS BIGINT) AS crashes, CASE WHEN bool_and(usual IS NOT NULL) THEN sum(usual) END AS expected
FROM runs GROUP BY run"""

COMPLETENESS_THRESHOLD_TRADEOFF_SQL = f"""
WITH {_QUALIFIED},
thresholds AS (SELECT unnest([0, 0.5, 0.6, 0.7, 0.8, 0.9, 0.95, 1]::DOUBLE[]) AS threshold),
matchable AS (
  SELECT row_number() OVER () AS rid, * FROM crashes c WHERE {_IN_BOX} AND crash_date IS NOT NULL),
reported AS (
  SELECT station_name, obs_date, latitude, longitude, complete_records::DOUBLE / total_records AS completeness,
         bool_or({_COMPLETE}) OVER (PARTITION BY station_name, obs_date) AS whole_day
  FROM station_days JOIN completeness USING (station_name)),
pairs AS (
  SELECT rid, station_name, completeness, whole_day,
         {_dist('m.latitude', 'm.longitude', 'r.latitude', 'r.longitude')} AS km
  FROM matchable m JOIN (SELECT DISTINCT * FROM reported) r ON r.obs_date = m.crash_date),
best AS (
  SELECT threshold, rid, min(struct_pack(km := km, station_name := station_name, whole_day := whole_day)) AS s
  FROM pairs JOIN thresholds ON completeness >= threshold GROUP BY threshold, rid)
SELECT threshold,
       (SELECT count(*) FROM completeness WHERE complete_records::DOUBLE / total_records >= threshold) AS stations,
       count(s) AS matched, (SELECT count(*) FROM matchable) - count(s) AS unmatched, avg(s.km) AS mean_km,
       count(*) FILTER (WHERE s.km > 24.14016) AS beyond_15_miles, count(*) FILTER (WHERE NOT s.whole_day) AS with_gaps
FROM thresholds LEFT JOIN best USING (threshold) GROUP BY threshold"""

QUERIES.update({
    "snow_episode_crashes": SNOW_EPISODE_CRASHES_SQL,
    "completeness_threshold_tradeoff": COMPLETENESS_THRESHOLD_TRADEOFF_SQL,
})
