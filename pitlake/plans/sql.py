"""The results of the batch jobs, expressed in DuckDB SQL over the exported tables."""

from pitlake.sources.feeds import snake_case
from pitlake.sources.sql import (
    CSV_LINES,
    JSON_DOCUMENTS,
    JSON_LINES,
    RESULTS,
    clock_time,
    differing_columns,
    newest,
)


def _upsert_sql(source: str, key: str) -> str:
    has_null_key = " OR ".join(f"{column} IS NULL" for column in key.split(", "))
    return f"""(
    SELECT * FROM (SELECT DISTINCT * FROM {source})
    QUALIFY {has_null_key} OR file_date = max(file_date) OVER (PARTITION BY {key}))"""


DEDUPLICATED_RESULTS = """kept AS (
    SELECT * FROM raw_results
    QUALIFY row_number() OVER (
        PARTITION BY file_date, race_id, driver_id ORDER BY result_id) = 1)"""

_ENRICHED_COLUMNS = f"""
    race_id, r.year AS race_year, nullif(r.name, '') AS race_name,
    r.date + {clock_time("r.time")} AS race_date, nullif(c.location, '') AS circuit_location,
    d.name.forename || ' ' || d.name.surname AS driver_name, driver_id,
    d.number AS driver_number, d.nationality AS driver_nationality, t.name AS team, grid,
    fastest_lap_time, k.time AS race_time, points, position, k.file_date"""

WRITTEN_RESULTS = f"""{DEDUPLICATED_RESULTS}, written AS (
    SELECT {_ENRICHED_COLUMNS}
    FROM kept k JOIN raw_races r USING (race_id, file_date)
    JOIN raw_circuits c USING (circuit_id, file_date)
    JOIN raw_drivers d USING (driver_id, file_date)
    JOIN raw_constructors t USING (constructor_id, file_date)),
stored AS (
    SELECT * FROM written
    QUALIFY file_date = max(file_date) OVER (PARTITION BY race_id, driver_id)),
stored_after AS (
    SELECT batch, w.* FROM written w
    JOIN (SELECT DISTINCT file_date AS batch FROM raw_results) ON file_date <= batch
    QUALIFY file_date = max(file_date) OVER (PARTITION BY batch, race_id, driver_id))"""

MERGE_SOURCE_ROWS = """offers AS (
    SELECT r.year AS race_year, t.name AS team_name, constructor_id, driver_id,
           d.name.forename || ' ' || d.name.surname AS driver_name, race_id, position, points,
           11 - position AS calculated_points, file_date,
           min(file_date) OVER entry AS first_offered, max(file_date) OVER entry AS last_offered
    FROM kept JOIN raw_races r USING (race_id, file_date)
    JOIN raw_drivers d USING (driver_id, file_date)
    JOIN raw_constructors t USING (constructor_id, file_date)
    WHERE position <= 10 WINDOW entry AS (PARTITION BY race_id, driver_id))"""

PROCESSED_CIRCUITS = f"""
SELECT circuit_id AS id, nullif(circuit_ref, '') AS circuit_ref, nullif(name, '') AS name,
       nullif(location, '') AS location, lat AS latitude, lng AS longitude, alt AS altitude,
       nullif(url, '') AS url, 'weekly_export' AS data_source, file_date
FROM {newest("raw_circuits")}"""

PROCESSED_RACES = f"""
SELECT race_id, year AS race_year, round, circuit_id, nullif(name, '') AS name,
       date + {clock_time("time")} AS race_time_stamp
FROM {newest("raw_races")}"""

PROCESSED_CONSTRUCTORS = f"""
SELECT constructor_id, constructor_ref, name, nationality, 'weekly_export' AS data_source, file_date
FROM {newest("raw_constructors")}"""

PROCESSED_DRIVERS = f"""
SELECT driver_id, driver_ref, number, code, name.forename || ' ' || name.surname AS name, dob,
       nationality
FROM {newest("raw_drivers")}"""

PROCESSED_RESULTS = f"""
WITH {DEDUPLICATED_RESULTS}
SELECT * EXCLUDE (file_date) REPLACE (
           CASE WHEN regexp_full_match(position_text, '[0-9]{{1,9}}') THEN position_text::INT END
           AS position_text),
       'weekly_export' AS data_source, file_date
FROM {_upsert_sql("kept", "result_id, race_id")}"""

_SELECT_WITH_LINEAGE = (
    "SELECT * EXCLUDE (file_date), 'weekly_export' AS data_source, file_date FROM "
)
PROCESSED_PIT_STOPS = _SELECT_WITH_LINEAGE + _upsert_sql(
    "raw_pit_stops", "race_id, driver_id, stop"
)
PROCESSED_LAP_TIMES = _SELECT_WITH_LINEAGE + _upsert_sql(
    "(SELECT * REPLACE (nullif(time, '') AS time) FROM raw_lap_times)",
    "race_id, driver_id, lap",
)
PROCESSED_QUALIFYING = _SELECT_WITH_LINEAGE + _upsert_sql(
    "raw_qualifying", "qualify_id, race_id"
)

RACE_RESULTS = f"WITH {WRITTEN_RESULTS} SELECT * FROM stored"

_REPAIRABLE_COLUMNS = """
    circuit_location driver_name driver_nationality driver_number fastest_lap_time file_date grid
    points position race_date race_name race_time race_year team"""

RACE_RESULT_REPAIRS = f"""
WITH {WRITTEN_RESULTS}, {RESULTS}, rebuilt AS (
    SELECT {_ENRICHED_COLUMNS}
    FROM results k JOIN {newest("raw_races")} r USING (race_id)
    JOIN {newest("raw_circuits")} c USING (circuit_id)
    JOIN {newest("raw_drivers")} d USING (driver_id)
    JOIN {newest("raw_constructors")} t USING (constructor_id))
SELECT race_id, driver_id, IF(o.race_id IS NULL, 'insert', 'update') AS repair,
       IF(repair = 'update', {differing_columns(_REPAIRABLE_COLUMNS)}, NULL) AS changed_columns
FROM rebuilt n LEFT JOIN stored o USING (race_id, driver_id)
WHERE changed_columns IS DISTINCT FROM ''"""


def _standings_sql(competitor_columns: str) -> str:
    return f"""
WITH {WRITTEN_RESULTS}, recomputed AS (
    SELECT batch, race_year, {competitor_columns}, sum(points)::BIGINT AS total_points,
           count(*) FILTER (position = 1) AS wins,
           rank() OVER (PARTITION BY batch, race_year
                        ORDER BY total_points DESC NULLS LAST, wins DESC)::INT AS rank
    FROM stored_after s
    WHERE EXISTS (FROM written w WHERE w.file_date = s.batch AND w.race_year = s.race_year)
    GROUP BY batch, race_year, {competitor_columns})
SELECT * EXCLUDE (batch) FROM recomputed
QUALIFY batch = max(batch) OVER (PARTITION BY race_year, {competitor_columns})"""


DRIVER_STANDINGS = _standings_sql("driver_name, driver_nationality")
CONSTRUCTOR_STANDINGS = _standings_sql("team")

_MISSED_DATE = "DATE '2021-03-28'"
BACKFILLED_TEAM_STANDINGS = f"""
WITH {WRITTEN_RESULTS}, before AS (
    WITH raw_results AS (SELECT * FROM main.raw_results WHERE file_date != {_MISSED_DATE})
    SELECT * FROM ({CONSTRUCTOR_STANDINGS})),
recomputed AS (
    SELECT race_year, team, sum(points)::BIGINT AS total_points,
           count(*) FILTER (position = 1) AS wins,
           rank() OVER (PARTITION BY race_year
                        ORDER BY total_points DESC NULLS LAST, wins DESC)::INT AS rank
    FROM stored WHERE race_year IN (SELECT race_year FROM stored WHERE file_date = {_MISSED_DATE})
    GROUP BY race_year, team)
SELECT * EXCLUDE (step), max(total_points) FILTER (step = 0) OVER same AS old_points,
       max(rank) FILTER (step = 0) OVER same AS old_rank
FROM (SELECT *, 0 AS step FROM before UNION ALL SELECT *, 1 FROM recomputed)
WINDOW same AS (PARTITION BY race_year, team) QUALIFY step = max(step) OVER same"""

SEASON_SUMMARY = f"""
WITH drivers AS ({DRIVER_STANDINGS}), teams AS ({CONSTRUCTOR_STANDINGS}), seasons AS (
    SELECT race_year, count(DISTINCT race_id) AS races, count(*) AS results
    FROM ({RACE_RESULTS}) GROUP BY race_year)
SELECT s.*, (SELECT count(*) FROM drivers WHERE race_year = s.race_year) AS drivers,
       (SELECT min(driver_name) FROM drivers WHERE race_year = s.race_year AND rank = 1)
           AS top_driver,
       (SELECT count(*) FROM teams WHERE race_year = s.race_year) AS teams,
       (SELECT min(team) FROM teams WHERE race_year = s.race_year AND rank = 1) AS top_team
FROM seasons s"""

CALCULATED_RACE_RESULTS = f"""
WITH {DEDUPLICATED_RESULTS}, {MERGE_SOURCE_ROWS}
SELECT f.race_year, f.team_name, driver_id, f.driver_name, race_id, l.position, l.points,
       l.calculated_points, f.file_date::TIMESTAMP AS created_date,
       nullif(l.file_date, f.file_date)::TIMESTAMP AS updated_date
FROM offers f JOIN offers l USING (race_id, driver_id)
WHERE f.file_date = f.first_offered AND l.file_date = l.last_offered"""

CALCULATED_RESULTS_RECONCILIATION = f"""
WITH {DEDUPLICATED_RESULTS}, {MERGE_SOURCE_ROWS}, batches AS (
    SELECT file_date, count(race_id) AS source_rows,
           count(*) FILTER (file_date = first_offered) AS inserted
    FROM (SELECT DISTINCT file_date FROM raw_results) LEFT JOIN offers USING (file_date)
    GROUP BY file_date)
SELECT *, source_rows - inserted AS updated,
       sum(inserted) OVER (ORDER BY file_date)::BIGINT AS table_rows,
       source_rows = table_rows AS counts_equal
FROM batches"""


def _first_seen_sql(job: str, source: str, key: str, nulls_match: bool = False) -> str:
    has_null_key = " OR ".join(f"{column} IS NULL" for column in key.split(", "))
    null_key_grouping = (
        "" if nulls_match else f", CASE WHEN {has_null_key} THEN {source} END"
    )
    return f"SELECT '{job}', min(file_date), DATE '9999-12-31' FROM {source} GROUP BY {key}{null_key_grouping}"


def _row_validity_sql(job: str, source: str, key: str) -> str:
    """Build SQL for each row's validity period, ignoring erasure, and its driver's erasure date."""
    key_not_null = " AND ".join(f"{column} IS NOT NULL" for column in key.split(", "))
    next_file_date = f"lead(file_date) OVER (PARTITION BY {key} ORDER BY file_date)"
    return f"""
    SELECT '{job}', file_date, coalesce(IF({key_not_null}, {next_file_date} - 1, NULL), DATE '9999-12-31'),
           erased
    FROM (SELECT DISTINCT * FROM {source}) LEFT JOIN erasures USING (driver_id)
    WHERE (erased < file_date) IS NOT TRUE"""


_DRIVER_SEASON_KEY = "race_year, driver_name, driver_nationality"

_STEPS = """batches AS (
    SELECT file_date FROM raw_circuits UNION SELECT file_date FROM raw_races
    UNION SELECT file_date FROM raw_constructors UNION SELECT file_date FROM raw_drivers
    UNION SELECT file_date FROM raw_results UNION SELECT file_date FROM raw_pit_stops
    UNION SELECT file_date FROM raw_lap_times UNION SELECT file_date FROM raw_qualifying),
steps AS (
    SELECT file_date, unnest([
        'ingest_circuits', 'ingest_races', 'ingest_constructors', 'ingest_drivers',
        'ingest_results', 'ingest_pit_stops', 'ingest_lap_times', 'ingest_qualifying',
        'race_results', 'driver_standings', 'constructor_standings', 'calculated_race_results'
    ]) AS job FROM batches)"""

TABLE_SIZES_PER_BATCH = f"""
WITH {WRITTEN_RESULTS}, {MERGE_SOURCE_ROWS}, {_STEPS}, presence(job, since, until) AS (
    SELECT 'ingest_circuits', file_date, file_date FROM raw_circuits
    UNION ALL SELECT 'ingest_races', file_date, file_date FROM raw_races
    UNION ALL SELECT 'ingest_constructors', file_date, file_date FROM raw_constructors
    UNION ALL SELECT 'ingest_drivers', file_date, file_date FROM raw_drivers
    UNION ALL {_first_seen_sql("ingest_results", "kept", "result_id, race_id")}
    UNION ALL {_first_seen_sql("ingest_pit_stops", "raw_pit_stops", "race_id, driver_id, stop")}
    UNION ALL {_first_seen_sql("ingest_lap_times", "raw_lap_times", "race_id, driver_id, lap")}
    UNION ALL {_first_seen_sql("ingest_qualifying", "raw_qualifying", "qualify_id, race_id")}
    UNION ALL {_first_seen_sql("race_results", "written", "race_id, driver_id")}
    UNION ALL {_first_seen_sql("driver_standings", "written", _DRIVER_SEASON_KEY, nulls_match=True)}
    UNION ALL {_first_seen_sql("constructor_standings", "written", "race_year, team", nulls_match=True)}
    UNION ALL {_first_seen_sql("calculated_race_results", "offers", "race_id, driver_id")})
SELECT file_date, s.job, count(p.job) AS row_count
FROM steps s LEFT JOIN presence p ON p.job = s.job AND file_date BETWEEN since AND until
GROUP BY ALL"""

TABLE_SIZES_AROUND_ERASURES = f"""
WITH {WRITTEN_RESULTS}, {MERGE_SOURCE_ROWS}, {_STEPS}, erasures AS (
    SELECT driver_id, min(file_date) AS erased
    FROM erasure_requests JOIN batches ON requested_at::DATE <= file_date GROUP BY driver_id),
admitted AS (
    SELECT *, lead(file_date, 1, DATE '9999-12-31') OVER (
        PARTITION BY race_id, driver_id ORDER BY file_date) AS replaced
    FROM written LEFT JOIN erasures USING (driver_id) WHERE (erased < file_date) IS NOT TRUE),
presence(job, since, until, erased) AS (
    SELECT 'ingest_circuits', file_date, file_date, NULL::DATE FROM raw_circuits
    UNION ALL SELECT 'ingest_races', file_date, file_date, NULL FROM raw_races
    UNION ALL SELECT 'ingest_constructors', file_date, file_date, NULL FROM raw_constructors
    UNION ALL SELECT 'ingest_drivers', file_date, file_date, erased
              FROM raw_drivers LEFT JOIN erasures USING (driver_id)
    UNION ALL {_row_validity_sql("ingest_results", "kept", "result_id, race_id")}
    UNION ALL {_row_validity_sql("ingest_pit_stops", "raw_pit_stops", "race_id, driver_id, stop")}
    UNION ALL {_row_validity_sql("ingest_lap_times", "raw_lap_times", "race_id, driver_id, lap")}
    UNION ALL {_row_validity_sql("ingest_qualifying", "raw_qualifying", "qualify_id, race_id")}
    UNION ALL {_row_validity_sql("race_results", "written", "race_id, driver_id")}
    UNION ALL {_row_validity_sql("calculated_race_results", "offers", "race_id, driver_id")}
    UNION ALL SELECT 'constructor_standings', min(file_date), DATE '9999-12-31', NULL
              FROM admitted GROUP BY race_year, team
    UNION ALL SELECT 'driver_standings', b.file_date, b.file_date,
                     IF(bool_or(least(replaced, erased) > b.file_date), NULL, b.file_date)
              FROM admitted a JOIN batches b
                ON b.file_date BETWEEN a.file_date AND least(replaced, erased)
              GROUP BY b.file_date, {_DRIVER_SEASON_KEY})
SELECT file_date, s.job, count(p.job) FILTER ((erased < file_date) IS NOT TRUE) AS loaded_rows,
       count(p.job) FILTER ((erased <= file_date) IS NOT TRUE) AS remaining_rows
FROM steps s LEFT JOIN presence p ON p.job = s.job AND file_date BETWEEN since AND until
GROUP BY ALL"""

PROGRESS_PER_BATCH = f"""
WITH {WRITTEN_RESULTS}, {MERGE_SOURCE_ROWS}, writes AS (
    SELECT 'ingest_results' AS job, points, file_date AS since,
           CASE WHEN race_id IS NOT NULL THEN
               lead(file_date) OVER (PARTITION BY result_id, race_id ORDER BY file_date)
           END AS until
    FROM kept
    UNION ALL SELECT 'race_results', points, file_date,
           lead(file_date) OVER (PARTITION BY race_id, driver_id ORDER BY file_date) FROM written
    UNION ALL SELECT 'calculated_race_results', points, file_date,
           lead(file_date) OVER (PARTITION BY race_id, driver_id ORDER BY file_date) FROM offers),
steps AS (
    SELECT file_date, unnest(['ingest_results', 'race_results', 'calculated_race_results']) AS job
    FROM (SELECT DISTINCT file_date FROM raw_results))
SELECT file_date, s.job, 1 AS commits, count(w.job) AS row_count,
       coalesce(sum(points), 0)::BIGINT AS points_sum
FROM steps s LEFT JOIN writes w
  ON w.job = s.job AND since <= file_date AND file_date < coalesce(until, DATE '9999-12-31')
GROUP BY ALL"""

_REGISTER_DAYS = """days AS (
    SELECT *, dense_rank() OVER (ORDER BY file_date)::INT AS version FROM driver_updates
    QUALIFY update_id = max(update_id) OVER (PARTITION BY file_date, driver_id))"""


def _register_sql(version_filter: str = "true") -> str:
    return f"""
WITH {_REGISTER_DAYS}
SELECT driver_id, dob,
       IF(version = 1, name.forename, upper(replace(name.forename, 'ß', 'ss'))) AS forename,
       IF(version = 1, name.surname, upper(replace(name.surname, 'ß', 'ss'))) AS surname,
       min(file_date) OVER driver AS created_date, nullif(file_date, created_date) AS updated_date
FROM days WHERE {version_filter} WINDOW driver AS (PARTITION BY driver_id)
QUALIFY file_date = max(file_date) OVER driver"""


REGISTER = _register_sql()
REGISTER_AFTER_TWO_DAYS = _register_sql("version <= 2")
RESTORED_REGISTER = f"""
SELECT *, coalesce(dob < DATE '1990-01-01', false) AS restored FROM ({REGISTER})"""
CONVERTED_REGISTER = f"SELECT *, 0 AS table_version FROM ({REGISTER})"

REGISTER_HISTORY = f"""
WITH {_REGISTER_DAYS},
ending AS (
    SELECT (SELECT coalesce(max(version), 0) FROM days) AS last_day,
           count(*) FILTER (dob < DATE '1990-01-01') AS older
    FROM ({REGISTER})),
commits(version, operation, inserted, updated, deleted) AS (
    SELECT 0, 'CREATE', 0, 0, 0
    UNION ALL SELECT version, 'MERGE', count(*) FILTER (is_new), count(*) FILTER (NOT is_new), 0
    FROM (SELECT version, version = min(version) OVER (PARTITION BY driver_id) AS is_new FROM days)
    GROUP BY version
    UNION ALL SELECT last_day + 1, 'DELETE', 0, 0, older FROM ending
    UNION ALL SELECT last_day + 2, 'MERGE', older, 0, 0 FROM ending)
SELECT *, sum(inserted - deleted) OVER (ORDER BY version)::BIGINT AS row_count FROM commits"""

PUBLISHED_ROWS_PER_TEAM = """
SELECT constructor_id, count(*) AS managed_rows, count(*) AS external_rows,
       count(*) AS folder_rows, count(*) AS partitioned_rows
FROM raw_results GROUP BY constructor_id"""

LATEST_BATCH_PER_RACE = """
SELECT * EXCLUDE (race_id), race_id FROM raw_pit_stops
QUALIFY file_date = max(file_date) OVER (PARTITION BY race_id)"""

_EDITS = """
v1 AS (SELECT * REPLACE (IF(position <= 10, 11 - position, points) AS points) FROM raw_results),
v2 AS (SELECT * REPLACE (IF(position <= 10, 21 - position, points) AS points) FROM v1),
v3 AS (SELECT * FROM v2 WHERE (position > 10) IS NOT TRUE),
v4 AS (SELECT * FROM v3 WHERE (points = 0) IS NOT TRUE)"""

EDITED_RESULTS = f"""
WITH {_EDITS}
SELECT result_id, race_id, driver_id, constructor_id, position, points, file_date FROM v4"""

_TABLE_TOTALS = "count(*) AS row_count, coalesce(sum(points), 0)::BIGINT AS points_sum"
RESULT_EDIT_AUDIT = f"""
WITH {_EDITS}
SELECT 0 AS version, 'WRITE' AS operation, count(*) AS affected_rows, {_TABLE_TOTALS} FROM raw_results
UNION ALL SELECT 1, 'UPDATE', count(*) FILTER (position <= 10), {_TABLE_TOTALS} FROM v1
UNION ALL SELECT 2, 'UPDATE', count(*) FILTER (position <= 10), {_TABLE_TOTALS} FROM v2
UNION ALL SELECT 3, 'DELETE', (SELECT count(*) FROM v2 WHERE position > 10), {_TABLE_TOTALS} FROM v3
UNION ALL SELECT 4, 'DELETE', (SELECT count(*) FROM v3 WHERE points = 0), {_TABLE_TOTALS} FROM v4"""

CONVERTED_LAP_TOTALS = """
SELECT version, race_id, count(*) AS row_count, sum(milliseconds)::BIGINT AS total_ms
FROM (SELECT *, unnest([0, 1]) AS version FROM raw_lap_times)
WHERE version = 0 OR (milliseconds <= 0) IS NOT TRUE GROUP BY ALL"""

PIT_STOPS_AT_INSTANTS = """
SELECT DISTINCT as_of, race_id, driver_id, stop, lap, milliseconds, file_date
FROM (SELECT *, unnest(['2021-03-01', '2021-03-28', '2021-04-10 12:00:00']::TIMESTAMP[]) AS as_of
      FROM raw_pit_stops)
WHERE file_date <= as_of AND driver_id IS NOT NULL AND stop IS NOT NULL
QUALIFY file_date = max(file_date) OVER (PARTITION BY as_of, race_id, driver_id, stop)"""

_LAP_READINGS = """readings AS (
    SELECT DISTINCT * FROM raw_lap_times WHERE driver_id IS NOT NULL AND lap IS NOT NULL)"""

RETAINED_LAP_VERSIONS = f"""
WITH {_LAP_READINGS}, versions AS (
    SELECT (row_number() OVER (ORDER BY file_date) - 1)::INT AS version,
           file_date::TIMESTAMP AS commit_time,
           coalesce(lead(file_date) OVER (ORDER BY file_date) > max(file_date) OVER () - 7, true)
               AS readable
    FROM (SELECT DISTINCT file_date FROM raw_lap_times)),
contents AS (
    SELECT version, lap, milliseconds FROM versions JOIN readings ON file_date <= commit_time
    QUALIFY file_date = max(file_date) OVER (PARTITION BY version, race_id, driver_id, lap))
SELECT version, commit_time, readable, IF(readable, count(lap), NULL) AS row_count,
       IF(readable, coalesce(sum(milliseconds), 0), NULL)::BIGINT AS total_ms
FROM versions LEFT JOIN contents USING (version) GROUP BY version, commit_time, readable"""

LAP_CHANGES = f"""
WITH {_LAP_READINGS}, compared AS (
    SELECT file_date, race_id, driver_id, lap,
           IF(lag(file_date) OVER history IS NULL, 'insert', 'update') AS change,
           lag(position) OVER history AS old_position, position AS new_position,
           lag(milliseconds) OVER history AS old_ms, milliseconds AS new_ms
    FROM readings WINDOW history AS (PARTITION BY race_id, driver_id, lap ORDER BY file_date))
SELECT * FROM compared
WHERE file_date > (SELECT min(file_date) FROM raw_lap_times)
  AND (change = 'insert' OR old_position IS DISTINCT FROM new_position
       OR old_ms IS DISTINCT FROM new_ms)"""

ROLLED_BACK_QUALIFYING = """
WITH sent AS (
    SELECT DISTINCT *, max(file_date) OVER () AS bad,
           max(file_date) OVER (PARTITION BY qualify_id, race_id) = bad AS reverted
    FROM raw_qualifying)
SELECT * EXCLUDE (bad) FROM sent WHERE file_date < bad AND race_id IS NOT NULL
QUALIFY file_date = max(file_date) OVER (PARTITION BY qualify_id, race_id)"""

DRIVER_VALIDITY_PERIODS = """
WITH snapshots AS (
    SELECT file_date, row_number() OVER (ORDER BY file_date) AS snapshot,
           lead(file_date, 1, DATE '9999-12-31') OVER (ORDER BY file_date) AS following
    FROM (SELECT DISTINCT file_date FROM raw_drivers)),
runs AS (
    SELECT driver_id, name.forename, name.surname, number, nationality, file_date, following,
           snapshot - row_number() OVER (
               PARTITION BY driver_id, name.forename, name.surname, number, nationality
               ORDER BY file_date) AS run
    FROM raw_drivers JOIN snapshots USING (file_date))
SELECT driver_id, min(file_date) AS valid_from,
       nullif(max(following), DATE '9999-12-31') AS valid_to,
       forename, surname, number, nationality
FROM runs GROUP BY driver_id, forename, surname, number, nationality, run"""


def _csv_number(index: int, alias: str, sql_type: str = "INT") -> str:
    is_integer = f"regexp_full_match(f[{index}], '-?[0-9]+')"
    return f"IF({is_integer}, try_cast(f[{index}] AS {sql_type}), NULL) AS {alias}"


def _json_numbers(sql_type: str, *fields: str) -> str:
    json_types = "'BIGINT', 'UBIGINT'" + (", 'DOUBLE'" if sql_type == "FLOAT" else "")
    return ", ".join(
        f"IF(json_type(o, '{field}') IN ({json_types}), try_cast(o ->> '{field}' AS {sql_type}), NULL)"
        f" AS {snake_case(field)}"
        for field in fields
    )


def _json_strings(*fields: str) -> str:
    return ", ".join(f"o ->> '{field}' AS {snake_case(field)}" for field in fields)


def _try_cast_date(expr: str) -> str:
    date_pattern = "'[0-9]{4}-[0-9]{2}-[0-9]{2}'"
    return (
        f"IF(regexp_full_match({expr}, {date_pattern}), try_cast({expr} AS DATE), NULL)"
    )


CLUB_RACES = f"""
WITH {CSV_LINES}
SELECT file_id, {_csv_number(1, "race_id", "BIGINT")}, {_csv_number(2, "race_year")},
       {_csv_number(3, "round")}, {_csv_number(4, "circuit_id", "BIGINT")}, f[5] AS name,
       {_try_cast_date("f[6]")} AS date, f[7] AS time, f[8] AS url
FROM csv_lines WHERE feed = 'races' AND line_number > 1 AND len(f) = 8 AND race_id IS NOT NULL"""

CLUB_LAP_TIMES = f"""
WITH {CSV_LINES}
SELECT file_id, file_date, {_csv_number(1, "race_id", "BIGINT")},
       {_csv_number(2, "driver_id", "BIGINT")}, {_csv_number(3, "lap")},
       {_csv_number(4, "position")}, f[5] AS time, {_csv_number(6, "milliseconds")}
FROM csv_lines WHERE feed = 'lap_times' AND len(f) = 6 AND race_id IS NOT NULL"""

CLUB_RESULTS = f"""
WITH {CSV_LINES}, {JSON_LINES}
SELECT file_id, {_json_numbers("BIGINT", "resultId", "raceId", "driverId", "constructorId")},
       {_json_numbers("INT", "number", "grid", "position", "positionText", "positionOrder")},
       {_json_numbers("INT", "points")}, {_json_strings("time")},
       {_json_numbers("INT", "milliseconds", "rank")}, {_json_strings("fastestLapTime")},
       {_json_numbers("FLOAT", "fastestLapSpeed")}, {_json_numbers("INT", "statusId")}
FROM json_lines WHERE feed = 'results' AND result_id IS NOT NULL"""

CLUB_DRIVERS = f"""
WITH {CSV_LINES}, {JSON_LINES}
SELECT file_id, {_json_numbers("BIGINT", "driverId")}, {_json_strings("driverRef")},
       {_json_numbers("INT", "number")}, {_json_strings("code")}, o ->> '$.name.forename' AS forename,
       o ->> '$.name.surname' AS surname, {_try_cast_date("o ->> 'dob'")} AS dob,
       {_json_strings("nationality")}
FROM json_lines WHERE feed = 'drivers' AND driver_id IS NOT NULL"""

CLUB_PIT_STOPS = f"""
WITH {JSON_DOCUMENTS}
SELECT file_id, {_json_numbers("BIGINT", "raceId", "driverId")}, {_json_strings("stop")},
       {_json_numbers("INT", "lap")}, {_json_strings("time", "duration")},
       {_json_numbers("INT", "milliseconds")}
FROM json_objects WHERE feed = 'pit_stops' AND race_id IS NOT NULL"""

CLUB_QUALIFYING = f"""
WITH {JSON_DOCUMENTS}
SELECT DISTINCT provider, file_date,
       {_json_numbers("BIGINT", "qualifyId", "raceId", "driverId", "constructorId")},
       {_json_numbers("INT", "number", "position")}, {_json_strings("q1", "q2", "q3")}
FROM json_objects WHERE feed = 'qualifying' AND qualify_id IS NOT NULL"""


def _delivery_log_sql(feed: str, accepted_query: str, key: str) -> str:
    key_not_null = " AND ".join(f"{column} IS NOT NULL" for column in key.split(", "))
    return f"""(
WITH files AS (SELECT * FROM landed_files WHERE feed = '{feed}'),
accepted AS (SELECT provider, file_date AS sent, a.* FROM ({accepted_query}) a
             JOIN (SELECT file_id, provider FROM files) USING (file_id)),
sound AS (SELECT DISTINCT * EXCLUDE (file_id) FROM accepted WHERE {key_not_null}),
verdicts AS (
    SELECT provider, feed, file_date, CASE
        WHEN bool_or(coalesce(body, '') = '') THEN 'empty'
        WHEN sum(units) > (SELECT count(*) FROM accepted a
                           WHERE a.provider = f.provider AND sent = f.file_date) THEN 'damaged'
        WHEN (SELECT count(*) > count(DISTINCT ({key})) FROM sound s
              WHERE s.provider = f.provider AND sent = f.file_date) THEN 'conflict'
        ELSE 'loaded' END AS status
    FROM files f LEFT JOIN unit_counts USING (file_id) GROUP BY provider, feed, file_date),
loaded AS (
    SELECT provider AS club, sent, sent = min(sent) OVER (PARTITION BY provider, {key}) AS is_new
    FROM sound JOIN verdicts USING (provider, file_date) WHERE status = 'loaded')
SELECT v.*, count(*) FILTER (is_new AND sent = file_date) AS inserted,
       count(*) FILTER (NOT is_new AND sent = file_date) AS updated,
       count(*) FILTER (is_new AND sent <= file_date) AS stored_rows
FROM verdicts v LEFT JOIN loaded ON club = provider GROUP BY ALL)"""


def _with_file_date(query: str) -> str:
    return f"SELECT r.*, file_date FROM ({query}) r JOIN landed_files USING (file_id)"


_ALL_QUALIFYING_RECORDS = CLUB_QUALIFYING.replace("DISTINCT provider", "file_id")
CLUB_DELIVERY_LOG = f"""
WITH {CSV_LINES}, {JSON_DOCUMENTS}, unit_counts AS (
    SELECT file_id, count(*) AS units FROM file_lines WHERE feed IN ('results', 'lap_times')
    GROUP BY file_id
    UNION ALL SELECT file_id, coalesce(len(objects), 1) FROM json_documents)
SELECT * FROM (
    {_delivery_log_sql("results", _with_file_date(CLUB_RESULTS), "result_id, race_id")}
    UNION ALL {_delivery_log_sql("pit_stops", _with_file_date(CLUB_PIT_STOPS), "race_id, driver_id, stop")}
    UNION ALL {_delivery_log_sql("lap_times", CLUB_LAP_TIMES, "race_id, driver_id, lap")}
    UNION ALL {_delivery_log_sql("qualifying", _ALL_QUALIFYING_RECORDS, "qualify_id, race_id")})"""

CLUB_STANDINGS = f"""
WITH {CSV_LINES}, {JSON_LINES}, sent AS (
    SELECT provider, file_date,
           {_json_numbers("BIGINT", "resultId", "raceId", "driverId", "points", "position")}
    FROM json_lines WHERE feed = 'results'),
results AS (
    SELECT * FROM sent WHERE result_id IS NOT NULL AND driver_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY provider, race_id, driver_id
        ORDER BY file_date DESC, result_id, points DESC NULLS LAST, position NULLS LAST) = 1),
races AS (
    SELECT provider, try_cast(f[1] AS BIGINT) AS race_id, try_cast(f[2] AS INT) AS race_year
    FROM csv_lines
    WHERE feed = 'races' AND len(f) = 8 AND regexp_full_match(f[1] || ' ' || f[2], '[0-9]+ [0-9]+')
      AND race_year IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY provider, race_id ORDER BY file_date DESC, race_year DESC) = 1)
SELECT provider, race_year, driver_id, sum(points)::BIGINT AS total_points,
       count(*) FILTER (position = 1) AS wins,
       rank() OVER (PARTITION BY provider, race_year
                    ORDER BY total_points DESC NULLS LAST, wins DESC)::INT AS rank
FROM results JOIN races USING (provider, race_id) GROUP BY provider, race_year, driver_id"""

_DRIVER_REFERENCES = """mentions AS (
    SELECT 'raw_drivers' AS table_name, file_date, driver_id FROM raw_drivers
    UNION ALL SELECT 'driver_updates', file_date, driver_id FROM driver_updates
    UNION ALL SELECT 'raw_results', file_date, driver_id FROM raw_results
    UNION ALL SELECT 'raw_qualifying', file_date, driver_id FROM raw_qualifying
    UNION ALL SELECT 'raw_pit_stops', file_date, driver_id FROM raw_pit_stops
    UNION ALL SELECT 'raw_lap_times', file_date, driver_id FROM raw_lap_times)"""

ERASURE_BACKLOG = f"""
WITH {_DRIVER_REFERENCES}, deadlines AS (
    SELECT driver_id, min(requested_at)::DATE + 30 AS due FROM erasure_requests GROUP BY driver_id)
SELECT driver_id, due, due < DATE '2021-04-27' AS overdue, count(DISTINCT table_name) AS tables,
       count(*) AS row_count
FROM deadlines JOIN mentions USING (driver_id) GROUP BY driver_id, due"""

ERASED_ROWS = f"""
WITH {_DRIVER_REFERENCES}
SELECT table_name, file_date, count(e.driver_id) AS deleted_rows,
       count(*) - count(e.driver_id) AS remaining_rows
FROM mentions LEFT JOIN (SELECT DISTINCT driver_id FROM erasure_requests) e USING (driver_id)
GROUP BY ALL"""
