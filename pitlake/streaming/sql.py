"""DuckDB reference queries over the exported tables for each streaming job's final output."""

from pitlake.sources.sql import LAPS, SEASON_RESULTS, clock_time, newest

CURRENT_LAPS = f"WITH {LAPS} SELECT * FROM laps"

TIMING_BOARD = f"""
WITH {LAPS}
SELECT race_id, driver_id, count(*) AS laps, max(lap) AS last_lap,
       last(position ORDER BY lap) AS last_position,
       min(milliseconds) FILTER (milliseconds > 0) AS best_ms,
       first(lap ORDER BY milliseconds, lap) FILTER (milliseconds > 0) AS best_lap,
       (sum(milliseconds) FILTER (milliseconds > 0))::BIGINT AS total_ms
FROM laps GROUP BY race_id, driver_id"""

ENRICHED_RESULTS = """
SELECT DISTINCT result_id, file_date, race_id, driver_id, r.year AS race_year,
       c.location AS circuit_location, d.name.forename || ' ' || d.name.surname AS driver_name,
       t.name AS team, position, points,
       c.circuit_id IS NOT NULL AND d.driver_id IS NOT NULL AND t.constructor_id IS NOT NULL
           AS complete
FROM raw_results LEFT JOIN raw_races r USING (race_id, file_date)
LEFT JOIN raw_circuits c USING (circuit_id, file_date)
LEFT JOIN raw_drivers d USING (driver_id, file_date)
LEFT JOIN raw_constructors t USING (constructor_id, file_date)"""

TEAM_STANDINGS = f"""
WITH {SEASON_RESULTS}
SELECT race_year, constructor_id, sum(points)::BIGINT AS total_points,
       count(*) FILTER (position = 1) AS wins,
       rank() OVER (
           PARTITION BY race_year ORDER BY total_points DESC NULLS LAST, wins DESC)::INT AS rank
FROM season_results WHERE constructor_id IS NOT NULL GROUP BY race_year, constructor_id"""

DISTINCT_STOP_RECORDS = "SELECT DISTINCT * EXCLUDE (file_date) FROM raw_pit_stops"

PIT_LANE_TRAFFIC = f"""
WITH events AS (
    SELECT DISTINCT race_id, driver_id, stop, {clock_time("time")} AS clock FROM raw_pit_stops
    WHERE driver_id IS NOT NULL AND stop IS NOT NULL),
dated AS (
    SELECT race_id, driver_id,
           date + IF(epoch({clock_time("time")}) - epoch(clock) > 43200, 1, 0) + clock AS happened
    FROM events JOIN {newest("raw_races")} USING (race_id))
SELECT race_id, time_bucket(INTERVAL 5 MINUTE, happened) - to_minutes(back) AS window_start,
       count(*) AS stops, count(DISTINCT driver_id) AS drivers
FROM (SELECT *, unnest([0, 5]) AS back FROM dated WHERE happened IS NOT NULL) GROUP BY ALL"""

STOPS_WITH_LAPS = """
SELECT DISTINCT race_id, driver_id, stop, file_date, lap, s.milliseconds AS stop_ms,
       l.milliseconds AS lap_ms, position
FROM raw_pit_stops s JOIN raw_lap_times l USING (race_id, driver_id, lap, file_date)
WHERE stop IS NOT NULL"""
