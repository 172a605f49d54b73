"""DuckDB reference queries for the data quality checks, run against the exported tables."""

from pitlake.plans.sql import PROCESSED_PIT_STOPS, PROCESSED_RESULTS, WRITTEN_RESULTS
from pitlake.sources.feeds import FEEDS
from pitlake.sources.sql import (
    CSV_LINES,
    JSON_DOCUMENTS,
    JSON_LINES,
    LAPS,
    RESULTS,
    SEASON_RESULTS,
    TIMED_LAPS,
    differing_columns,
    lap_time_ms,
    newest,
)

RESULTS_PER_RACE = f"""
SELECT race_id, count(*) AS row_count FROM ({PROCESSED_RESULTS})
GROUP BY race_id ORDER BY race_id DESC NULLS LAST"""

PIT_STOPS_PER_DRIVER = f"""
SELECT race_id, driver_id, count(*) AS stop_count FROM ({PROCESSED_PIT_STOPS}) GROUP BY ALL"""

DUPLICATE_RESULTS = """
SELECT file_date, race_id, driver_id, count(*) AS row_count,
       count(DISTINCT result_id) AS result_ids, min(result_id) AS kept_result_id
FROM raw_results GROUP BY ALL HAVING count(*) > 1"""

MERGE_PREVIEW = """
WITH sent AS (SELECT file_date, race_id, driver_id, count(*) AS n FROM raw_results GROUP BY ALL),
judged AS (
    SELECT *, race_id IS NULL OR driver_id IS NULL AS keyless,
           EXISTS (FROM sent t WHERE t.race_id = s.race_id AND t.driver_id = s.driver_id
                                 AND t.file_date < s.file_date) AS known
    FROM sent s)
SELECT file_date, sum(n)::BIGINT AS source_rows, sum(IF(keyless, n, 0))::BIGINT AS null_key_rows,
       sum(IF(known, n, 0))::BIGINT AS matched_rows,
       sum(IF(keyless OR known, 0, n))::BIGINT AS new_rows,
       count(*) FILTER (known AND n > 1) AS ambiguous_keys,
       count(*) FILTER (NOT keyless AND NOT known AND n > 1) AS doubled_keys,
       ambiguous_keys > 0 AS would_fail
FROM judged GROUP BY file_date"""

RECENT_QUALIFYING = """
SELECT DISTINCT qualify_id, race_id, driver_id, position, file_date::TIMESTAMP AS ingestion_date,
       file_date
FROM raw_qualifying WHERE race_id IS NOT NULL
QUALIFY file_date = max(file_date) OVER (PARTITION BY qualify_id, race_id)
    AND file_date >= DATE '2021-04-27' - 30"""

FIRST_LAPS = f"WITH {LAPS} SELECT * FROM laps ORDER BY race_id, driver_id, lap LIMIT 10"

ROWS_PER_LAST_BATCH = f"""
WITH {WRITTEN_RESULTS}
SELECT file_date, race_year, race_id, count(*) AS row_count
FROM stored WHERE race_year > 2019 GROUP BY ALL"""

AFFECTED_SEASONS = f"""
WITH {WRITTEN_RESULTS}
SELECT batch AS file_date, race_year, count(*) FILTER (s.file_date = batch) AS batch_rows,
       count(*) AS season_rows
FROM stored_after s GROUP BY batch, race_year HAVING batch_rows > 0"""

RACE_RESULTS_DRIFT = f"""
WITH {WRITTEN_RESULTS}, {RESULTS}, rebuilt AS (
    SELECT race_id, driver_id, t.name AS team, points
    FROM results JOIN {newest("raw_races")} USING (race_id)
    JOIN {newest("raw_circuits")} USING (circuit_id) JOIN {newest("raw_drivers")} USING (driver_id)
    JOIN {newest("raw_constructors")} t USING (constructor_id))
SELECT race_id, driver_id,
       CASE WHEN s.race_id IS NULL THEN 'missing' WHEN r.race_id IS NULL THEN 'extra'
            WHEN s.team IS DISTINCT FROM r.team OR s.points IS DISTINCT FROM r.points THEN 'stale'
       END AS drift,
       s.team AS stored_team, r.team AS rebuilt_team, s.points AS stored_points,
       r.points AS rebuilt_points
FROM stored s FULL JOIN rebuilt r USING (race_id, driver_id) WHERE drift IS NOT NULL"""

ORPHAN_REFERENCES = " UNION ALL ".join(
    f"""
SELECT '{fact_table}' AS table_name, '{entity}_id' AS column_name, file_date,
       count(*) FILTER (id IS NULL) AS null_rows, count(*) FILTER (known) AS matched_rows,
       count(*) FILTER (later AND NOT known) AS late_rows,
       count(*) FILTER (id IS NOT NULL AND NOT later AND NOT known) AS orphan_rows
FROM (SELECT file_date, {entity}_id AS id,
             EXISTS (FROM raw_{entity}s d
                     WHERE d.{entity}_id = f.{entity}_id AND d.file_date = f.file_date) AS known,
             EXISTS (FROM raw_{entity}s d
                     WHERE d.{entity}_id = f.{entity}_id AND d.file_date > f.file_date) AS later
      FROM {fact_table} f)
GROUP BY file_date"""
    for fact_table, entities in {
        "raw_results": ("race", "driver", "constructor"),
        "raw_qualifying": ("race", "driver", "constructor"),
        "raw_pit_stops": ("race", "driver"),
        "raw_lap_times": ("race", "driver"),
    }.items()
    for entity in entities
)


def _snapshot_changes_sql(entity: str, columns: str) -> str:
    return f"""(
WITH steps AS (
    SELECT file_date AS later, lag(file_date) OVER (ORDER BY file_date) AS earlier
    FROM (SELECT DISTINCT file_date FROM raw_{entity}s) QUALIFY earlier IS NOT NULL)
SELECT 'raw_{entity}s' AS table_name, later AS file_date, {entity}_id AS id,
       CASE WHEN o.later IS NULL THEN 'added' WHEN n.later IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       IF(change = 'changed', {differing_columns(columns)}, NULL) AS changed_columns
FROM (FROM raw_{entity}s JOIN steps ON file_date = earlier) o
FULL JOIN (FROM raw_{entity}s JOIN steps ON file_date = later) n USING (later, {entity}_id)
WHERE changed_columns IS DISTINCT FROM '')"""


DIMENSION_CHANGES = " UNION ALL ".join(
    [
        _snapshot_changes_sql("circuit", "alt circuit_ref lat lng location name url"),
        _snapshot_changes_sql("race", "circuit_id date name round time url year"),
        _snapshot_changes_sql("constructor", "constructor_ref name nationality url"),
        _snapshot_changes_sql(
            "driver", "code dob driver_ref name nationality number url"
        ),
    ]
)

NAME_COLLISIONS = f"""
WITH {SEASON_RESULTS}
SELECT race_year, name.forename || ' ' || name.surname AS driver_name,
       count(DISTINCT driver_id) AS drivers, count(DISTINCT [nationality]) AS nationalities,
       nationalities > 1 AS splits_standings
FROM season_results JOIN {newest("raw_drivers")} USING (driver_id)
WHERE driver_name IS NOT NULL GROUP BY race_year, driver_name HAVING drivers > 1"""

# DuckDB computes edit distance on bytes, so map each pair of names to single-byte characters first.
DUPLICATE_DRIVER_CANDIDATES = f"""
WITH people AS (
    SELECT driver_id, dob, replace(lower(name.forename || name.surname), ' ', '') AS spelling
    FROM {newest("raw_drivers")}),
pairs AS (
    SELECT a.driver_id AS driver_a, b.driver_id AS driver_b, dob, a.spelling AS x, b.spelling AS y,
           array_to_string(list_distinct(string_split(x || y, '')), '') AS letters,
           array_to_string(list_transform(range(33, 127), lambda c: chr(c::INT)), '') AS bytes
    FROM people a JOIN people b USING (dob) WHERE a.driver_id < b.driver_id)
SELECT driver_a, driver_b, dob,
       levenshtein(translate(x, letters, bytes), translate(y, letters, bytes))::INT AS distance
FROM pairs WHERE distance <= 2"""

LAP_VALIDATION_COUNTS = f"""
SELECT file_date,
       CASE WHEN driver_id IS NULL OR lap IS NULL THEN 'null_key' WHEN lap < 1 THEN 'bad_lap'
            WHEN coalesce(milliseconds, 0) <= 0 THEN 'no_time' WHEN text_ms IS NULL THEN 'bad_text'
            WHEN text_ms != milliseconds THEN 'mismatch' ELSE 'ok' END AS verdict,
       count(*) AS row_count, count(DISTINCT race_id) AS races
FROM (SELECT *, {lap_time_ms("time")} AS text_ms FROM raw_lap_times) GROUP BY ALL"""

LAPS_AGAINST_RESULTS = f"""
WITH {TIMED_LAPS}, {RESULTS}, driven AS (
    SELECT race_id, driver_id, count(*) AS laps, max(lap) - count(*) AS missing_laps,
           sum(milliseconds)::BIGINT AS laps_ms
    FROM timed_laps WHERE lap >= 1 GROUP BY ALL)
SELECT driven.*, milliseconds AS result_ms,
       CASE WHEN result_id IS NULL THEN 'no_result' WHEN missing_laps > 0 THEN 'missing_laps'
            WHEN milliseconds != laps_ms THEN 'time_mismatch' END AS finding
FROM driven LEFT JOIN results USING (race_id, driver_id) WHERE finding IS NOT NULL"""

FILE_AUDIT = f"""
WITH {CSV_LINES}, {JSON_LINES}, {JSON_DOCUMENTS}, units AS (
    SELECT file_id, coalesce(len(f) = IF(feed = 'races', 8, 6), false) AS good FROM csv_lines
    WHERE feed = 'lap_times' OR line_number > 1
    UNION ALL SELECT file_id, o IS NOT NULL FROM json_lines
    UNION ALL SELECT file_id, true FROM json_objects
    UNION ALL SELECT file_id, false FROM json_documents WHERE objects IS NULL),
counts AS (
    SELECT file_id, count(*) FILTER (good) AS records, count(*) FILTER (NOT good) AS malformed
    FROM landed_files LEFT JOIN units USING (file_id) GROUP BY file_id)
SELECT file_id,
       CASE WHEN coalesce(body, '') = '' THEN 'empty'
            WHEN feed NOT IN ('races', 'lap_times', 'drivers', 'results', 'pit_stops', 'qualifying')
                THEN 'unknown'
            WHEN malformed > 0 THEN 'damaged' ELSE 'ok' END AS status,
       records, malformed,
       IF(body != '',
          nullif(min(file_id) OVER (PARTITION BY provider, feed, file_date, body), file_id),
          NULL) AS copy_of
FROM landed_files JOIN counts USING (file_id)"""

MISSING_FEEDS = """
WITH owed AS (
    SELECT provider, file_date,
           unnest(['races', 'drivers', 'results', 'pit_stops', 'lap_times', 'qualifying']) AS feed
    FROM (SELECT provider, min(file_date) AS joined FROM landed_files GROUP BY provider)
    JOIN (SELECT DISTINCT file_date FROM landed_files) ON file_date >= joined)
SELECT provider, o.file_date, feed,
       IF(count(*) FILTER (f.file_date = o.file_date) = 0, 'absent', 'empty') AS reason,
       max(f.file_date) FILTER (f.file_date < o.file_date AND body != '') AS last_delivered
FROM owed o LEFT JOIN landed_files f USING (provider, feed) GROUP BY provider, o.file_date, feed
HAVING count(*) FILTER (f.file_date = o.file_date AND body != '') = 0"""

RESULT_FIELD_TYPES = f"""
WITH {CSV_LINES}, {JSON_LINES}, fields AS (
    SELECT file_date, o, unnest(list_distinct(json_keys(o))) AS field FROM json_lines
    WHERE feed = 'results'),
typed AS (
    SELECT file_date, field, nullif(json_type(o, '/' || field), 'NULL') AS kind,
           kind LIKE '%BIGINT' AND try_cast(o ->> ('/' || field) AS BIGINT) IS NOT NULL AS whole
    FROM fields)
SELECT file_date, field,
       CASE WHEN bool_and(whole) FILTER (kind IS NOT NULL) THEN 'bigint'
            WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
            WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
            WHEN bool_and(kind = 'OBJECT') THEN 'struct'
            WHEN bool_and(kind = 'ARRAY') THEN 'array' ELSE 'string' END AS inferred_type,
       count(*) AS present, count(kind) AS filled
FROM typed GROUP BY file_date, field"""

FASTEST_LAP_MISMATCHES = f"""
WITH {TIMED_LAPS}, {RESULTS}, best AS (
    SELECT race_id, driver_id, lap AS best_lap, milliseconds AS best_lap_ms FROM timed_laps
    QUALIFY row_number() OVER (PARTITION BY race_id, driver_id ORDER BY milliseconds, lap) = 1)
SELECT best.*, {lap_time_ms("fastest_lap_time")} AS official_ms,
       IF(best_lap_ms < official_ms, 'quicker_lap_timed', 'official_lap_missing') AS finding
FROM best JOIN results USING (race_id, driver_id) WHERE best_lap_ms != official_ms"""

MISSING_VALUE_COUNTS = " UNION ALL ".join(
    rf"""
SELECT 'raw_{name}' AS table_name, file_date, '{column}' AS column_name, count(*) AS row_count,
       count(*) FILTER ({column} IS NULL) AS null_rows,
       count(*) FILTER ({column}::VARCHAR = '\N') AS marked_rows,
       count(*) FILTER (trim({column}::VARCHAR, ' ') = '') AS blank_rows
FROM raw_{name} GROUP BY file_date"""
    for name, feed in FEEDS.items()
    for column in feed.columns
)


def _batch_composition_sql(table: str, *key: str) -> str:
    join_condition = " AND ".join(f"o.{column} = n.{column}" for column in key)
    has_null_key = " OR ".join(f"n.{column} IS NULL" for column in key)
    return f"""(
WITH sent AS (
    SELECT {", ".join(key)}, file_date, row(*COLUMNS(* EXCLUDE (file_date))) AS content,
           count(*) AS times
    FROM {table} GROUP BY ALL),
compared AS (
    SELECT n.*, {has_null_key} AS keyless,
           (SELECT arg_max(o.content, o.file_date) FROM sent o
            WHERE {join_condition} AND o.file_date < n.file_date) AS earlier
    FROM sent n)
SELECT '{table}' AS table_name, file_date, sum(times - 1)::BIGINT AS repeated_rows,
       count(*) FILTER (keyless) AS keyless_rows,
       count(*) FILTER (NOT keyless AND earlier IS NULL) AS new_rows,
       count(earlier) FILTER (earlier IS DISTINCT FROM content) AS corrected_rows,
       count(earlier) FILTER (earlier IS NOT DISTINCT FROM content) AS resent_rows
FROM compared GROUP BY file_date)"""


BATCH_COMPOSITION = " UNION ALL ".join(
    [
        _batch_composition_sql("raw_results", "result_id"),
        _batch_composition_sql("raw_qualifying", "qualify_id"),
        _batch_composition_sql("raw_pit_stops", "race_id", "driver_id", "stop"),
        _batch_composition_sql("raw_lap_times", "race_id", "driver_id", "lap"),
    ]
)

RACE_FEED_COVERAGE = f"""
SELECT race_id, year AS race_year, date,
       (SELECT min(file_date) FROM raw_results WHERE race_id = r.race_id) AS results_since,
       (SELECT min(file_date) FROM raw_qualifying WHERE race_id = r.race_id) AS qualifying_since,
       (SELECT min(file_date) FROM raw_lap_times WHERE race_id = r.race_id) AS lap_times_since,
       (SELECT min(file_date) FROM raw_pit_stops WHERE race_id = r.race_id) AS pit_stops_since
FROM {newest("raw_races")} r WHERE date < DATE '2021-04-27'"""

CLASSIFICATION_CONFLICTS = f"""
WITH {RESULTS}, placed AS (
    SELECT *, count(*) OVER (PARTITION BY race_id, position) AS holders FROM results)
SELECT race_id, count(*) AS entrants, count(*) FILTER (position = 1) AS winners,
       count(DISTINCT position) FILTER (position >= 1 AND holders > 1) AS shared_places,
       greatest(max(position), 0) - count(DISTINCT position) FILTER (position >= 1) AS vacant_places
FROM placed GROUP BY race_id HAVING winners != 1 OR shared_places > 0 OR vacant_places > 0"""
