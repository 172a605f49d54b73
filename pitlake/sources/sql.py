"""DuckDB common table expressions shared by each package's ``sql`` module.

Those modules hold a reference implementation of each job, written for clarity rather than scale.
The tests compare the Spark jobs' output against them.
"""


def _latest_records_sql(table: str, key: str, tie_break: str = "") -> str:
    key_not_null = " AND ".join(f"{column} IS NOT NULL" for column in key.split(", "))
    return f"""(
    SELECT * FROM {table} WHERE {key_not_null}
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY file_date DESC {tie_break}) = 1)"""


def newest(table: str) -> str:
    """Return a subquery that selects the latest snapshot of a dimension."""
    return f"(SELECT * FROM {table} WHERE file_date = (SELECT max(file_date) FROM {table}))"


def lap_time_ms(expr: str) -> str:
    """Return an expression that parses an m:ss.SSS string to milliseconds, or null if invalid."""
    return rf"""CASE WHEN regexp_full_match({expr}, '[0-9]{{1,3}}:[0-5][0-9]\.[0-9]{{3}}')
        THEN split_part({expr}, ':', 1)::INT * 60000
             + replace(split_part({expr}, ':', 2), '.', '')::INT END"""


def clock_time(expr: str) -> str:
    """Return an expression that parses an HH:mm:ss string to a TIME, or null if invalid."""
    return f"""CASE WHEN regexp_full_match({expr}, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
        THEN {expr}::TIME END"""


def differing_columns(columns: str) -> str:
    """Return an expression listing which of ``columns`` differ between rows ``o`` and ``n``."""
    names = ", ".join(
        f"IF(o.{c} IS DISTINCT FROM n.{c}, '{c}', NULL)" for c in columns.split()
    )
    return f"concat_ws(',', {names})"


RESULTS = "results AS " + _latest_records_sql(
    "raw_results", "race_id, driver_id", ", result_id"
)
QUALIFYING = "qualifying AS " + _latest_records_sql(
    "raw_qualifying", "race_id, driver_id", ", qualify_id"
)
STOPS = "stops AS " + _latest_records_sql("raw_pit_stops", "race_id, driver_id, stop")
LAPS = "laps AS " + _latest_records_sql("raw_lap_times", "race_id, driver_id, lap")
TIMED_LAPS = f"{LAPS}, timed_laps AS (SELECT * FROM laps WHERE milliseconds > 0)"
CALENDAR = f"""calendar AS (
    SELECT race_id, year AS race_year, round, circuit_id FROM {newest("raw_races")})"""
SEASON_RESULTS = f"""{RESULTS}, {CALENDAR},
season_results AS (SELECT * FROM results JOIN calendar USING (race_id))"""

FILE_LINES = r"""file_lines AS (
    SELECT file_id, provider, feed, file_date, unnest(lines) AS line,
           generate_subscripts(lines, 1) AS line_number
    FROM (SELECT *, list_filter(regexp_split_to_array(body, '\r?\n'), lambda l: l != '') AS lines
          FROM landed_files))"""

CSV_LINES = f"""{FILE_LINES}, csv_lines AS (
    SELECT *, CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)*') THEN
        list_transform(
            regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
            lambda f: nullif(IF(f LIKE '"%', replace(f[2:-2], '""', '"'), f), ''))
        END AS f
    FROM file_lines WHERE feed IN ('races', 'lap_times'))"""

JSON_LINES = """json_lines AS (
    SELECT *, CASE WHEN json_type(try_cast(line AS JSON)) = 'OBJECT' THEN line::JSON END AS o
    FROM file_lines WHERE feed IN ('drivers', 'results'))"""

JSON_DOCUMENTS = """json_documents AS (
    SELECT *, CASE json_type(j) WHEN 'OBJECT' THEN [j] WHEN 'ARRAY' THEN
        CASE WHEN list_has_all(['OBJECT'], json_type(j, '$[*]')) THEN json_extract(j, '$[*]') END
        END AS objects
    FROM (SELECT *, try_cast(body AS JSON) AS j FROM landed_files
          WHERE feed IN ('pit_stops', 'qualifying') AND body != '')),
json_objects AS (SELECT *, unnest(objects) AS o FROM json_documents)"""
