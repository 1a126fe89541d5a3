"""DuckDB reference SQL for the expected results of the people queries.

Instants are represented as UTC timestamps.
"""

from collections.abc import Mapping


def _to_utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def _to_paris_time(utc_time: str) -> str:
    return f"timezone('Europe/Paris', timezone('UTC', {utc_time}))"


def _format_paris_time(utc_time: str) -> str:
    is_dst = f"{_to_paris_time(utc_time)} - {utc_time} = INTERVAL 2 HOUR"
    local_time = f"strftime({_to_paris_time(utc_time)}, '%Y-%m-%d %H:%M:%S')"
    return f"{local_time} || if({is_dst}, ' CEST+0200', ' CET+0100')"


def _typed_people_sql(source_table: str) -> str:
    return rf"""(
        SELECT date_trunc('hour', {_to_utc("received_at")}) AS pt, name, age,
               CASE WHEN regexp_full_match(dob, '\d{{4}}-\d\d-\d\d') AND dob >= '0001'
                    THEN try_cast(dob AS DATE) END AS dob,
               {_to_utc("entered_at")} AS entered_at, {_to_utc("received_at")} AS received_at
        FROM {source_table})"""


_PEOPLE = _typed_people_sql("people_inserts")


def _union_labelled_filters(columns: str, conditions: Mapping[str, str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{name}' AS filter_name, {columns} FROM {_PEOPLE} WHERE {condition}"
        for name, condition in conditions.items()
    )


def _filter_modes_sql(expr: str, exact: str, lower: str, upper: str) -> str:
    conditions = {
        "exact": f"{expr} = '{exact}'",
        "lower": f"{expr} >= '{lower}'",
        "upper": f"{expr} <= '{upper}'",
        "both": f"{expr} BETWEEN '{lower}' AND '{upper}'",
        "exact_and_bounds": f"{expr} = '{exact}'",
    }
    return _union_labelled_filters("pt, name, age, dob", conditions)


TYPED_PEOPLE = f"SELECT name, age, dob FROM {_PEOPLE}"

PEOPLE_BY_HOUR = f"SELECT pt, name, age, dob FROM {_PEOPLE}"

PEOPLE_WITH_ZONE_TIME = (
    f"SELECT pt, name, age, dob, pt AS zone_partitiontime FROM {_PEOPLE}"
)

PEOPLE_BY_ENTRY_HOUR = f"""
    SELECT date_trunc('hour', entered_at) AS entered_hour, entered_at, name, age, dob
    FROM {_PEOPLE}"""

PEOPLE_AFTER_RETENTION = f"""
    SELECT if(entered_hour < '2024-10-27', 'archive', 'live') AS stored_in, *
    FROM ({PEOPLE_BY_ENTRY_HOUR})"""

PEOPLE_WITH_LONG_NAMES = f"""
    {PEOPLE_BY_HOUR}
    WHERE age >= 30 AND regexp_matches(name, '[a-z]{{7}}') AND pt >= '2024-03-31'
      AND pt + INTERVAL 1 HOUR BETWEEN '2024-03-31 00:00:00' AND '2024-10-27 01:00:00'"""

PEOPLE_BY_AGE_RANGE = f"""
    SELECT CASE WHEN age IS NULL THEN 'no_age'
                WHEN age BETWEEN 0 AND 99 THEN (age // 10 * 10)::VARCHAR
                ELSE 'out_of_range' END AS age_partition, name, age, dob
    FROM {_PEOPLE}"""

PEOPLE_WITH_EARLY_BIRTH_DATES = f"""
    SELECT name, age, CASE WHEN received_at < '2024-07-01' THEN dob END AS dob FROM {_PEOPLE}"""

PEOPLE_AFTER_RELOAD = f"""
    WITH cleaned AS (
        SELECT DISTINCT * FROM people_inserts WHERE {_to_utc("received_at")}::DATE = '2024-10-26'
        UNION ALL
        SELECT * FROM people_inserts WHERE {_to_utc("received_at")}::DATE <> '2024-10-26')
    SELECT pt, name, age, dob FROM {_typed_people_sql("cleaned")}"""

PEOPLE_FILTERED_BY_HOUR = f"{PEOPLE_BY_HOUR} WHERE pt = '2024-03-31 00:00:00'"

PEOPLE_FILTERED_BY_HOUR_AND_AGE = f"""
    {PEOPLE_BY_HOUR}
    WHERE pt BETWEEN '2024-10-26 08:00:00' AND '2024-10-26 20:00:00' AND age BETWEEN 30 AND 50"""

PARTITION_TIME_READS = _filter_modes_sql(
    "pt",
    exact="2024-10-27 01:00:00",
    lower="2024-03-31 01:00:00",
    upper="2024-10-26 09:00:00",
)

_ZONE_TIME_MODES = _filter_modes_sql(
    "pt + INTERVAL 1 HOUR",
    exact="2024-10-27 01:00:00",
    lower="2024-03-31 10:00:00",
    upper="2024-10-27 00:00:00",
)

ZONE_TIME_READS = f"SELECT * FROM ({_ZONE_TIME_MODES}) WHERE pt >= '2024-03-31'"

AGE_READS = _union_labelled_filters(
    "name, age, dob",
    {
        "middle": "age BETWEEN 35 AND 50",
        "high": "age BETWEEN 95 AND 150",
        "low": "age BETWEEN -5 AND 9",
        "unknown": "age IS NULL",
    },
)

PEOPLE_IN_SUMMER_TIME = f"""
    SELECT pt, {_to_paris_time("pt")} AS local_hour, name, age, dob
    FROM {_PEOPLE}
    WHERE local_hour BETWEEN '2024-03-31 02:00:00' AND '2024-10-27 02:00:00'"""

GUARDED_READS = f"""
    WITH recent AS (FROM {_PEOPLE} WHERE pt >= '2024-10-26 09:00:00')
    SELECT 'lower_bound' AS request, true AS allowed, count(*) AS n_rows FROM recent
    UNION ALL SELECT 'lower_bound_and_age', true, count(*) FROM recent WHERE age >= 30
    UNION ALL SELECT unnest(['no_filter', 'empty_filter', 'age_only', 'zone_only']), false, NULL"""

LOCAL_DAYS = f"""
    SELECT {_to_paris_time("received_at")}::DATE AS local_date, count(*) AS n_rows,
           count(DISTINCT pt) AS n_hours, coalesce(avg(age), 0) AS mean_age
    FROM {_PEOPLE}
    GROUP BY 1"""

PARSED_CLIENT_TIMES = r"""
    WITH pieces AS (
        SELECT client_time, regexp_extract(
            trim(client_time, ' '),
            '^(\d{4}-\d\d-\d\d[ T](\d\d):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)'
                || '(?:Z|([+-])(\d\d):([0-5]\d))?\z',
            ['local', 'hour', 'sign', 'hours', 'minutes']) AS piece
        FROM people_inserts),
    offsets AS (
        SELECT *, coalesce(try_cast(piece.hours AS INT) * 60 + try_cast(piece.minutes AS INT), 0)
                  * if(piece.sign = '-', -1, 1) AS ahead
        FROM pieces)
    SELECT client_time,
           CASE WHEN piece.local >= '0001' AND piece.hour < '24' AND abs(ahead) <= 18 * 60
                THEN try_cast(piece.local AS TIMESTAMP) - to_minutes(ahead) END AS parsed_at
    FROM offsets"""

HOUR_BOUNDS = f"""
    SELECT received_at, lower_bound, upper_bound, {_to_paris_time("received_at")} AS local_time,
           {_format_paris_time("lower_bound")} AS lower_text, {_format_paris_time("upper_bound")} AS upper_text
    FROM (SELECT DISTINCT received_at, pt AS lower_bound, pt + INTERVAL 1 HOUR AS upper_bound
          FROM {_PEOPLE})"""

NOMINAL_BIRTH_DATES = f"""
    SELECT name, age, as_of_year, make_date(born, 4, 1) AS april_dob,
           lpad(born::VARCHAR, 4, '0') || '-01-01' AS january_dob_text
    FROM (SELECT name, age, year(received_at)::INT AS as_of_year,
                 CASE WHEN age BETWEEN as_of_year - 9999 AND as_of_year - 1
                      THEN as_of_year - age END AS born
          FROM {_PEOPLE})"""

ENTRY_HOUR_COUNTS = f"""
    SELECT date_trunc('hour', entered_at) AS entered_hour, count(*) AS n_rows,
           count(*) FILTER (received_at > entered_at + INTERVAL 1 HOUR) AS n_late
    FROM {_PEOPLE}
    WHERE entered_at IS NOT NULL
    GROUP BY 1"""
