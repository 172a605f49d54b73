"""DuckDB reference queries for the analytics reports, run against the exported tables."""

from pitlake.plans.sql import DEDUPLICATED_RESULTS, MERGE_SOURCE_ROWS
from pitlake.sources.sql import (
    CALENDAR,
    LAPS,
    QUALIFYING,
    RESULTS,
    SEASON_RESULTS,
    STOPS,
    TIMED_LAPS,
    lap_time_ms,
)

DOMINANT_DRIVERS = f"""
WITH {DEDUPLICATED_RESULTS}, {MERGE_SOURCE_ROWS}
SELECT driver_id, count(*) AS total_races, sum(calculated_points)::BIGINT AS total_points,
       avg(calculated_points) AS avg_points,
       rank() OVER (ORDER BY total_points DESC, total_races)::INT AS rank
FROM offers WHERE file_date = last_offered GROUP BY driver_id"""

DOMINANT_TEAMS = f"""
WITH {DEDUPLICATED_RESULTS}, {MERGE_SOURCE_ROWS}, seasons AS (
    SELECT race_year, constructor_id, sum(calculated_points)::BIGINT AS total_points
    FROM offers WHERE file_date = last_offered GROUP BY ALL)
SELECT s.*, sum(p.total_points)::BIGINT AS three_year_points,
       rank() OVER (PARTITION BY s.race_year ORDER BY three_year_points DESC)::INT AS rank
FROM seasons s JOIN seasons p
  ON p.constructor_id = s.constructor_id AND s.race_year - p.race_year BETWEEN 0 AND 2
GROUP BY s.race_year, s.constructor_id, s.total_points"""

STANDINGS_BY_ROUND = f"""
WITH {SEASON_RESULTS}, totals AS (
    SELECT race_year, r.round, driver_id, coalesce(sum(points), 0)::BIGINT AS total_points,
           count(*) FILTER (position = 1) AS wins
    FROM (SELECT DISTINCT race_year, round FROM season_results) r
    JOIN season_results s USING (race_year) WHERE s.round <= r.round GROUP BY ALL)
SELECT *,
       rank() OVER (
           PARTITION BY race_year, round ORDER BY total_points DESC, wins DESC)::INT AS rank,
       max(total_points) OVER (PARTITION BY race_year, round) - total_points AS points_behind
FROM totals"""

STANDINGS_MOVEMENT = f"""
WITH {CALENDAR}, batches AS (
    SELECT file_date AS batch, lead(file_date) OVER (ORDER BY file_date) AS following
    FROM (SELECT DISTINCT file_date FROM raw_results)),
standing AS (
    SELECT * FROM raw_results JOIN batches ON file_date <= batch WHERE driver_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY batch, race_id, driver_id ORDER BY file_date DESC, result_id) = 1),
states AS (
    SELECT batch, following, race_year, constructor_id, coalesce(sum(points), 0)::BIGINT AS total,
           rank() OVER (PARTITION BY batch, race_year
                        ORDER BY total DESC, count(*) FILTER (position = 1) DESC)::INT AS place
    FROM standing JOIN calendar USING (race_id) WHERE constructor_id IS NOT NULL
    GROUP BY batch, following, race_year, constructor_id)
SELECT file_date, race_year, constructor_id, o.total AS old_points, n.total AS new_points,
       o.place AS old_rank, n.place AS new_rank
FROM (SELECT following AS file_date, * FROM states) o
FULL JOIN (SELECT batch AS file_date, * FROM states) n USING (file_date, race_year, constructor_id)
WHERE file_date > (SELECT min(batch) FROM batches)
  AND (o.total IS DISTINCT FROM n.total OR o.place IS DISTINCT FROM n.place)"""

POINTS_ROLLUP = f"""
WITH {SEASON_RESULTS}
SELECT CASE grouping(race_year, constructor_id, driver_id)
           WHEN 0 THEN 'driver' WHEN 1 THEN 'team' WHEN 3 THEN 'season' ELSE 'all' END AS level,
       race_year, constructor_id, driver_id, count(*) AS entries, count(DISTINCT race_id) AS races,
       coalesce(sum(points), 0)::BIGINT AS total_points, count(*) FILTER (position = 1) AS wins
FROM season_results GROUP BY ROLLUP (race_year, constructor_id, driver_id) HAVING count(*) > 0"""

DRIVER_CAREERS = f"""
WITH {SEASON_RESULTS}, numbered AS (
    SELECT *, row_number() OVER career AS start_number,
           lag(constructor_id IGNORE NULLS) OVER career AS last_team
    FROM season_results
    WINDOW career AS (PARTITION BY driver_id ORDER BY race_year, round, race_id)),
runs AS (
    SELECT *, start_number - max(IF(points > 0, 0, start_number))
                  OVER (PARTITION BY driver_id ORDER BY start_number) AS run
    FROM numbered)
SELECT driver_id, min(race_year) AS first_year, max(race_year) AS last_year, count(*) AS entries,
       count(*) FILTER (position = 1) AS wins, count(*) FILTER (position IN (1, 2, 3)) AS podiums,
       coalesce(sum(points), 0)::BIGINT AS total_points,
       count(*) FILTER (constructor_id != last_team) AS team_changes,
       max(run) AS longest_scoring_run
FROM runs GROUP BY driver_id"""

TEAMMATE_HEAD_TO_HEAD = f"""
WITH {SEASON_RESULTS}
SELECT race_year, constructor_id, a.driver_id AS driver_a, b.driver_id AS driver_b,
       count(*) AS races, count(*) FILTER (a.position_order < b.position_order) AS a_ahead,
       count(*) FILTER (b.position_order < a.position_order) AS b_ahead,
       coalesce(sum(a.points), 0)::BIGINT AS a_points,
       coalesce(sum(b.points), 0)::BIGINT AS b_points
FROM season_results a JOIN season_results b USING (race_year, race_id, constructor_id)
WHERE a.driver_id < b.driver_id GROUP BY ALL"""

GRID_OUTCOMES = f"""
WITH {SEASON_RESULTS}
SELECT circuit_id, grid, count(*) AS starts, count(*) FILTER (position = 1) AS wins,
       count(*) FILTER (position BETWEEN 1 AND 3) AS podiums,
       count(*) FILTER (position BETWEEN 1 AND 10) AS top_tens,
       count(*) FILTER (position IS NULL) AS unclassified, avg(grid - position) AS avg_places_gained
FROM season_results WHERE grid >= 1 GROUP BY ALL"""

RACE_WEEKEND_SUMMARY = f"""
WITH {RESULTS}, {QUALIFYING}, {LAPS}, {STOPS}
SELECT race_id, driver_id, q.position AS qualifying_position, grid, r.position, points,
       coalesce(l.n, 0) AS laps, best_lap_ms, coalesce(s.n, 0) AS stops, pit_ms
FROM results r FULL JOIN qualifying q USING (race_id, driver_id)
FULL JOIN (SELECT race_id, driver_id, count(*) AS n,
                  min(milliseconds) FILTER (milliseconds > 0) AS best_lap_ms
           FROM laps GROUP BY ALL) l USING (race_id, driver_id)
FULL JOIN (SELECT race_id, driver_id, count(*) AS n,
                  (sum(milliseconds) FILTER (milliseconds > 0))::BIGINT AS pit_ms
           FROM stops GROUP BY ALL) s USING (race_id, driver_id)"""

QUALIFYING_GAPS = f"""
WITH {QUALIFYING}, sessions AS (
    SELECT race_id, driver_id, unnest(['q1', 'q2', 'q3']) AS session, unnest([q1, q2, q3]) AS text
    FROM qualifying),
best AS (
    SELECT race_id, driver_id, {lap_time_ms("text")} AS best_ms, session AS best_session
    FROM sessions WHERE best_ms IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY race_id, driver_id ORDER BY best_ms, session) = 1)
SELECT *, best_ms - min(best_ms) OVER (PARTITION BY race_id) AS gap_ms,
       rank() OVER (PARTITION BY race_id ORDER BY best_ms)::INT AS pace_rank
FROM best"""

CIRCUIT_LAP_RECORDS = f"""
WITH {TIMED_LAPS}, {CALENDAR}, personal AS (
    SELECT * FROM timed_laps JOIN calendar USING (race_id)
    QUALIFY row_number() OVER (
        PARTITION BY circuit_id, driver_id ORDER BY milliseconds, race_id, lap) = 1)
SELECT circuit_id,
       row_number() OVER (
           PARTITION BY circuit_id ORDER BY milliseconds, race_id, driver_id)::INT AS place,
       race_id, race_year, driver_id, lap, milliseconds
FROM personal QUALIFY place <= 10"""

RACE_TRACE = f"""
WITH {TIMED_LAPS}, trace AS (
    SELECT race_id, driver_id, lap, (sum(milliseconds) OVER so_far)::BIGINT AS elapsed_ms
    FROM timed_laps WHERE lap >= 1 WINDOW so_far AS (PARTITION BY race_id, driver_id ORDER BY lap)
    QUALIFY count(*) OVER so_far = lap)
SELECT *, (row_number() OVER field)::INT AS running_order,
       elapsed_ms - first(elapsed_ms) OVER field AS gap_ms,
       elapsed_ms - lag(elapsed_ms) OVER field AS interval_ms
FROM trace WINDOW field AS (PARTITION BY race_id, lap ORDER BY elapsed_ms, driver_id)"""

POSITION_CHANGES = f"""
WITH {LAPS}
SELECT l.race_id, l.driver_id, count(*) FILTER (l.position = 1) AS laps_led,
       min(l.position) AS best_position,
       sum(greatest(p.position - l.position, 0))::BIGINT AS places_gained,
       sum(greatest(l.position - p.position, 0))::BIGINT AS places_lost
FROM laps l LEFT JOIN laps p
  ON p.race_id = l.race_id AND p.driver_id = l.driver_id AND p.lap = l.lap - 1
WHERE l.position IS NOT NULL GROUP BY ALL"""

STINT_PACE = f"""
WITH {TIMED_LAPS}, {STOPS}, numbered AS (
    SELECT *, 1 + (SELECT count(DISTINCT s.lap) FROM stops s
                   WHERE s.race_id = l.race_id AND s.driver_id = l.driver_id
                     AND s.lap < l.lap)::INT AS stint
    FROM timed_laps l),
marked AS (
    SELECT *, lap > min(lap) OVER run AND lap < max(lap) OVER run AS inside
    FROM numbered WINDOW run AS (PARTITION BY race_id, driver_id, stint))
SELECT race_id, driver_id, stint, min(lap) AS first_lap, max(lap) AS last_lap, count(*) AS laps,
       avg(milliseconds) AS avg_ms,
       IF(count(*) >= 4, regr_slope(milliseconds, lap) FILTER (inside), NULL) AS ms_per_lap
FROM marked GROUP BY race_id, driver_id, stint"""

PIT_CREW_RANKING = f"""
WITH {STOPS}, {SEASON_RESULTS}, timed AS (
    SELECT race_id, driver_id, milliseconds AS stop_ms,
           milliseconds - min(milliseconds) OVER (PARTITION BY race_id) AS excess
    FROM stops WHERE milliseconds > 0)
SELECT race_year, constructor_id, count(*) AS stops, min(stop_ms) AS best_ms,
       median(excess)::DOUBLE AS median_excess_ms,
       rank() OVER (PARTITION BY race_year ORDER BY median_excess_ms)::INT AS rank
FROM timed JOIN season_results USING (race_id, driver_id) WHERE constructor_id IS NOT NULL
GROUP BY race_year, constructor_id"""

PIT_STOP_COST = f"""
WITH {STOPS}, {TIMED_LAPS}, pace AS (
    SELECT race_id, driver_id, median(milliseconds)::DOUBLE AS typical FROM timed_laps GROUP BY ALL)
SELECT s.race_id, s.driver_id, stop, s.lap,
       i.milliseconds + o.milliseconds - 2 * typical AS time_lost_ms,
       o.position - b.position AS places_lost
FROM stops s JOIN pace USING (race_id, driver_id) JOIN timed_laps i USING (race_id, driver_id, lap)
JOIN timed_laps o ON o.race_id = s.race_id AND o.driver_id = s.driver_id AND o.lap = s.lap + 1
LEFT JOIN timed_laps b
  ON b.race_id = s.race_id AND b.driver_id = s.driver_id AND b.lap = s.lap - 1"""

CAUTION_PERIODS = f"""
WITH {TIMED_LAPS}, field AS (
    SELECT race_id, lap, median(milliseconds)::DOUBLE AS field_ms FROM timed_laps GROUP BY ALL),
slow AS (
    SELECT *, median(field_ms) OVER (PARTITION BY race_id) AS normal_ms FROM field
    QUALIFY field_ms > 1.25 * normal_ms)
SELECT race_id, min(lap) AS first_lap, max(lap) AS last_lap, max(field_ms / normal_ms) AS peak_ratio
FROM (SELECT *, lap - row_number() OVER (PARTITION BY race_id ORDER BY lap) AS run FROM slow)
GROUP BY race_id, run"""

DRIVER_TRANSFERS = f"""
WITH {SEASON_RESULTS}, seasons AS (
    SELECT driver_id, race_year, first(constructor_id ORDER BY starts DESC, constructor_id) AS team,
           avg(coalesce(points, 0)) AS per_race
    FROM (SELECT *, count(*) OVER (PARTITION BY driver_id, race_year, constructor_id) AS starts
          FROM season_results WHERE constructor_id IS NOT NULL)
    GROUP BY driver_id, race_year)
SELECT n.driver_id, n.race_year, o.race_year AS previous_year, o.team AS from_constructor_id,
       n.team AS to_constructor_id, o.per_race AS points_per_race_before,
       n.per_race AS points_per_race_after
FROM seasons n JOIN seasons o ON o.driver_id = n.driver_id AND o.race_year < n.race_year
QUALIFY o.race_year = max(o.race_year) OVER (PARTITION BY n.driver_id, n.race_year)
    AND o.team != n.team"""

TEAM_RELIABILITY = f"""
WITH {SEASON_RESULTS}, starts AS (
    SELECT *, position_text = 'R' AS retired,
           count(*) FILTER (position_text = 'R')
               OVER (PARTITION BY race_year, constructor_id, status_id) AS alike
    FROM season_results WHERE constructor_id IS NOT NULL AND position_text IS DISTINCT FROM 'W')
SELECT race_year, constructor_id, count(*) AS starts, count(*) FILTER (retired) AS retirements,
       retirements / count(*) AS retirement_rate,
       first(status_id ORDER BY alike DESC, status_id)
           FILTER (retired AND status_id IS NOT NULL) AS main_status_id
FROM starts GROUP BY race_year, constructor_id"""

PIT_STRATEGIES = f"""
WITH {SEASON_RESULTS}, {STOPS}, entries AS (
    SELECT race_id, driver_id, circuit_id, grid, position, count(stop) AS stops, min(lap) AS lap
    FROM season_results LEFT JOIN stops USING (race_id, driver_id)
    WHERE grid >= 1 AND position IS NOT NULL AND race_id IN (SELECT race_id FROM stops)
    GROUP BY ALL)
SELECT circuit_id, stops, count(*) AS finishers, count(*) FILTER (position IN (1, 2, 3)) AS podiums,
       avg(grid - position) AS avg_places_gained, avg(lap) AS avg_first_stop_lap
FROM entries GROUP BY ALL"""

UNDERCUTS = f"""
WITH {LAPS}, {STOPS}, attempts AS (
    SELECT s.race_id, s.driver_id, s.lap, min(r.driver_id) AS rival_id
    FROM stops s
    JOIN laps o ON o.race_id = s.race_id AND o.driver_id = s.driver_id AND o.lap = s.lap - 1
    JOIN laps r ON r.race_id = s.race_id AND r.lap = o.lap AND r.position = o.position - 1
    GROUP BY ALL),
answered AS (
    SELECT a.*, min(s.lap) AS rival_lap
    FROM attempts a
    JOIN stops s ON s.race_id = a.race_id AND s.driver_id = rival_id AND s.lap >= a.lap
    GROUP BY ALL)
SELECT a.*, o.position < r.position AS worked
FROM answered a
JOIN laps o ON o.race_id = a.race_id AND o.driver_id = a.driver_id AND o.lap = rival_lap + 1
JOIN laps r ON r.race_id = a.race_id AND r.driver_id = rival_id AND r.lap = rival_lap + 1
WHERE rival_lap - a.lap BETWEEN 1 AND 3 AND worked IS NOT NULL"""
