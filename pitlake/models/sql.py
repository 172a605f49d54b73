"""DuckDB queries over the exported tables for the models that can be expressed in SQL."""

from pitlake.sources.sql import SEASON_RESULTS

RACE_CHAMPIONSHIPS = f"""
WITH RECURSIVE {SEASON_RESULTS}, starts AS (
    SELECT race_id, race_year, round, count(*) OVER (PARTITION BY race_id) AS entrants,
           lag(race_id) OVER season AS origin, lag(round) OVER season AS origin_round
    FROM season_results
    WINDOW season AS (PARTITION BY race_year, driver_id ORDER BY round, race_id)),
links AS (
    SELECT race_id, origin FROM starts WHERE origin_round < round
    GROUP BY race_id, origin, entrants HAVING count(*) > entrants / 2),
chains(race_id, opener) AS (
    SELECT DISTINCT race_id, race_id FROM starts ANTI JOIN links USING (race_id)
    UNION ALL SELECT l.race_id, opener FROM links l JOIN chains c ON c.race_id = l.origin)
SELECT DISTINCT race_id, race_year, round, entrants,
       min(race_id) OVER (PARTITION BY opener) AS championship_id
FROM starts JOIN chains USING (race_id)"""

CHAMPIONSHIP_STANDINGS = f"""
WITH {SEASON_RESULTS}
SELECT race_year, championship_id, driver_id, sum(points)::BIGINT AS total_points,
       count(*) FILTER (position = 1) AS wins,
       rank() OVER (PARTITION BY championship_id
                    ORDER BY total_points DESC NULLS LAST, wins DESC)::INT AS rank
FROM season_results JOIN ({RACE_CHAMPIONSHIPS}) USING (race_id, race_year)
GROUP BY race_year, championship_id, driver_id"""

TITLE_DECIDERS = f"""
WITH {SEASON_RESULTS}, counting AS (
    SELECT * FROM calendar JOIN championship_races USING (race_id)
    WHERE championship_id IS NOT NULL),
scored AS (SELECT * FROM results JOIN counting USING (race_id)),
rounds AS (
    SELECT DISTINCT championship_id, race_year, round AS after,
           (SELECT count(*) FROM counting c WHERE c.championship_id = s.championship_id
              AND c.race_year = s.race_year AND c.round > s.round) AS races_left
    FROM scored s),
tallies AS (
    SELECT championship_id, race_year, after, races_left, driver_id,
           coalesce(sum(points), 0)::BIGINT AS total, count(*) FILTER (position = 1) AS wins
    FROM scored JOIN rounds USING (championship_id, race_year) WHERE round <= after GROUP BY ALL),
leaders AS (
    SELECT *, lead(total, 1, 0) OVER ranked AS second,
           (total, wins) > (second + 25 * races_left, lead(wins, 1, 0) OVER ranked + races_left)
           AND (total, wins) > (25 * races_left, races_left) AS safe
    FROM tallies
    WINDOW ranked AS (PARTITION BY championship_id, race_year, after ORDER BY total DESC, wins DESC)
    QUALIFY row_number() OVER ranked = 1)
SELECT championship_id, race_year, IF(safe, after, NULL) AS decided_round,
       IF(safe, driver_id, NULL) AS driver_id, total AS total_points,
       total - second AS points_ahead, races_left
FROM leaders
QUALIFY row_number() OVER (
    PARTITION BY championship_id, race_year ORDER BY safe DESC, IF(safe, after, -after)) = 1"""
