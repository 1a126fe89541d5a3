"""DuckDB reference SQL for the weather queries."""

_COLUMN_TYPES = {
    "station_number": "BIGINT",
    "year": "BIGINT",
    "month": "BIGINT",
    "day": "BIGINT",
    "max_temperature": "DOUBLE",
    "min_temperature": "DOUBLE",
    "rain": "BOOLEAN",
    "snow": "BOOLEAN",
}
_TYPE_PATTERNS = {
    "BIGINT": r"[+-]?\d+",
    "DOUBLE": r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?",
    "BOOLEAN": "true|false",
}
COLUMNS = ", ".join(_COLUMN_TYPES)


def _typed_readings_sql(raw_query: str, select_prefix: str = "") -> str:
    """Build SQL that casts string columns, keeping rows where every value is valid or null."""
    casts = ", ".join(
        f"try_cast({name} AS {sql_type}) AS {name}"
        for name, sql_type in _COLUMN_TYPES.items()
    )
    is_valid = " AND ".join(
        f"""(texts.{name} IS NULL OR regexp_full_match(texts.{name}, '{_TYPE_PATTERNS[sql_type]}')
             AND isfinite(try_cast(texts.{name} AS {sql_type})::DOUBLE))"""
        for name, sql_type in _COLUMN_TYPES.items()
    )
    return f"SELECT {select_prefix}{casts} FROM ({raw_query}) AS texts WHERE {is_valid}"


def _json_readings_sql(source: str, select_prefix: str = "") -> str:
    fields = ", ".join(
        f"json_extract_string(object, '$.{name}') AS {name}" for name in _COLUMN_TYPES
    )
    return _typed_readings_sql(
        rf"""SELECT line_id, {fields}
        FROM (SELECT line_id, CASE WHEN json_valid(line) THEN line END AS object FROM {source})
        WHERE json_type(object) = 'OBJECT' AND NOT regexp_matches(object, ',\s*}}\s*$')""",
        select_prefix,
    )


_CSV_FIELDS = ", ".join(
    f"""nullif(regexp_replace(fields[{position}], '^"(.*)"$', '\\1'), '') AS {name}"""
    for position, name in enumerate(_COLUMN_TYPES, start=1)
)

ALL_READINGS = f"SELECT {COLUMNS} FROM weather_inserts"

UNIQUE_READINGS = f"SELECT DISTINCT row_id, sent_at, {COLUMNS} FROM weather_inserts"

UNIQUE_SENT_READINGS = f"""
    SELECT * REPLACE (make_timestamp(epoch_us(sent_at)) AS sent_at) FROM ({UNIQUE_READINGS})"""

JSON_READINGS = _json_readings_sql("weather_json_lines")

NUMBERED_JSON_READINGS = _json_readings_sql("weather_json_lines", "line_id, ")

_RAW_CSV_ROWS = f"""
    SELECT line_id, {_CSV_FIELDS}
    FROM (SELECT line_id, string_split(lower(line), ',') AS fields FROM weather_csv_lines)
    WHERE len(fields) = 8"""

CSV_READINGS = _typed_readings_sql(_RAW_CSV_ROWS)

NUMBERED_CSV_READINGS = _typed_readings_sql(_RAW_CSV_ROWS, "line_id, ")

JSON_FILE_OUTCOMES = f"""
    WITH files AS (
        SELECT file_name, count(*) FILTER (trim(line, ' ') <> '') AS n_lines
        FROM weather_json_lines GROUP BY 1),
    checked AS (
        SELECT *, (SELECT count(*) FROM (
            {_json_readings_sql("weather_json_lines WHERE file_name = files.file_name")})) AS n_valid
        FROM files)
    SELECT file_name, if(n_valid = n_lines, 'loaded', 'failed') AS status,
           n_lines - n_valid AS n_bad_lines, if(n_valid = n_lines, n_valid, 0) AS n_rows_loaded
    FROM checked"""

MONTHLY_CONTRIBUTIONS = f"""
    SELECT source, year, month, count(*) AS n_rows, count(DISTINCT station_number) AS n_stations,
           count(min_temperature) AS n_with_minimum,
           count(*) FILTER (rain) AS n_rain, count(*) FILTER (snow) AS n_snow
    FROM (SELECT 'inserts' AS source, {COLUMNS} FROM ({UNIQUE_READINGS})
          UNION ALL SELECT 'json', * FROM ({JSON_READINGS})
          UNION ALL SELECT 'csv', * FROM ({CSV_READINGS}))
    GROUP BY 1, 2, 3"""

_STATION_DAY_KEYS = "station_number, year, month, day"

RECONCILIATION = f"""
    WITH csv AS ({CSV_READINGS}), json AS ({JSON_READINGS})
    SELECT {_STATION_DAY_KEYS}, coalesce(n_csv, 0) AS n_csv, coalesce(n_json, 0) AS n_json,
           CASE WHEN in_json.n_json IS NULL THEN 'csv_only'
                WHEN in_csv.n_csv IS NULL THEN 'json_only'
                WHEN differs THEN 'differ' ELSE 'agree' END AS status
    FROM (SELECT {_STATION_DAY_KEYS}, count(*) AS n_csv FROM csv GROUP BY ALL) AS in_csv
    FULL JOIN (SELECT {_STATION_DAY_KEYS}, count(*) AS n_json FROM json GROUP BY ALL) AS in_json USING ({_STATION_DAY_KEYS})
    LEFT JOIN (
        SELECT {_STATION_DAY_KEYS}, bool_or(abs(csv.max_temperature - json.max_temperature) > 0.05) AS differs
        FROM csv JOIN json USING ({_STATION_DAY_KEYS}) GROUP BY ALL) USING ({_STATION_DAY_KEYS})
    WHERE station_number IS NOT NULL AND year IS NOT NULL
      AND month IS NOT NULL AND day IS NOT NULL"""

CURRENT_READINGS = f"""
    SELECT station_number, reading_date, row_id, sent_at,
           max_temperature, min_temperature, rain, snow
    FROM (SELECT *, try(make_date(year, month, day)) AS reading_date
          FROM ({UNIQUE_SENT_READINGS})
          WHERE year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12 AND day BETWEEN 1 AND 31)
    WHERE station_number IS NOT NULL AND reading_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY station_number, reading_date ORDER BY sent_at DESC, row_id DESC) = 1"""

MONTHLY_SUMMARY = f"""
    SELECT station_number, year(reading_date) AS year, month(reading_date) AS month,
           count(*) AS n_days,
           avg(max_temperature) FILTER (max_temperature BETWEEN -150 AND 150) AS mean_max,
           max(max_temperature) FILTER (max_temperature BETWEEN -150 AND 150) AS highest,
           min(min_temperature) FILTER (min_temperature BETWEEN -150 AND 150) AS lowest,
           count(*) FILTER (rain) AS rain_days, count(*) FILTER (snow) AS snow_days
    FROM ({CURRENT_READINGS})
    GROUP BY 1, 2, 3"""

_UNNESTED = f"""(
    SELECT DISTINCT row_id, {COLUMNS}, addresses IS NOT NULL AS has_addresses,
           addresses.city AS city, addresses.postal_code AS postal_code,
           len(addresses.ips)::INT AS n_ips, addresses.ips AS ips
    FROM weather_addresses)"""

FLATTENED_ADDRESSES = f"""
    SELECT row_id, generate_subscripts(ips, 1)::INT AS ip_no, * EXCLUDE (row_id, ips),
           unnest(ips) AS ip
    FROM {_UNNESTED}
    UNION ALL
    SELECT row_id, 0, * EXCLUDE (row_id, ips), NULL FROM {_UNNESTED} WHERE coalesce(n_ips, 0) = 0"""

DESCRIBED_ADDRESSES = f"""
    SELECT * EXCLUDE (ips),
           if(n_ips = 0, '', array_to_string([coalesce(ip, 'None') FOR ip IN ips], '|')) AS ips_text
    FROM {_UNNESTED}"""

IP_USAGE = """
    SELECT ip, count(DISTINCT row_id) AS n_readings, count(DISTINCT station_number) AS n_stations,
           count(DISTINCT addresses.city) AS n_cities
    FROM (SELECT *, unnest(addresses.ips) AS ip FROM weather_addresses)
    WHERE ip IS NOT NULL
    GROUP BY ip"""
