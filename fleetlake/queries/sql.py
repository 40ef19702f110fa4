"""DuckDB SQL fragments shared by the `<NAME>_SQL` reference queries.

Each rule is implemented as simply as possible and independently of the Spark code, so that
comparing the two is meaningful. Helpers that transform a table return a parenthesised subquery.
"""

import string

FIELD_TYPES = {
    "vin": "VARCHAR",
    "manufacturer": "VARCHAR",
    "year": "BIGINT",
    "model": "VARCHAR",
    "latitude": "DOUBLE",
    "longitude": "DOUBLE",
    "timestamp": "BIGINT",
    "velocity": "BIGINT",
    "frontLeftDoorState": "VARCHAR",
    "wipersState": "BOOLEAN",
    "gearPosition": "VARCHAR",
    "driverSeatbeltState": "VARCHAR",
}
FIELDS = ", ".join(FIELD_TYPES)

BLANK_VIN = "(coalesce(trim(vin), '') = '')"
RECEIVED = "make_timestamp(epoch_us(received_at))"
HAS_POSITION = """(latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    AND NOT (latitude = 0 AND longitude = 0))"""
DATE_HOUR = "(date::VARCHAR || 'T' || lpad(hour::VARCHAR, 2, '0') || ':00')"


def received_before(cutoff: str) -> str:
    """Build a predicate for deliveries received before a UTC cutoff."""
    return f"({RECEIVED} < TIMESTAMP '{cutoff}:00')"


def normalize_name(expr: str) -> str:
    """Trim a string expression and uppercase its ASCII letters."""
    return f"translate(trim({expr}), '{string.ascii_lowercase}', '{string.ascii_uppercase}')"


def floor_to(value: str, width: int) -> str:
    """Round an integer expression down to a multiple of `width`."""
    return f"({value}::HUGEINT - ({value} % {width} + {width}) % {width})"


def parse_int(expr: str) -> str:
    """Parse a decimal string and round it to a 32-bit integer, or null if invalid."""
    whitespace = r"[ \t\n\v\f\r]*"
    return rf"""CASE WHEN regexp_full_match({expr},
        '{whitespace}[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?{whitespace}')
        THEN TRY_CAST(round(TRY_CAST({expr} AS DOUBLE)) AS INTEGER) END"""


GEAR = f"""CASE lower(trim(gearPosition)) WHEN 'reverse' THEN -1 WHEN 'neutral' THEN 0
    ELSE {parse_int("gearPosition")} END"""
UNREADABLE_GEAR = f"(gearPosition IS NOT NULL AND {GEAR} IS NULL)"


def has_token(expr: str) -> str:
    """Build a predicate for strings that contain a suspicious SQL token."""
    return rf"regexp_matches({expr}, '''|;|--|/\*|\(')"


def matches_pattern(expr: str) -> str:
    """Build a predicate for strings that match a standard SQL injection pattern."""
    return (
        rf"regexp_matches({expr}, '(?s)''.*''|;|\b(ALTER|CREATE|DELETE|DROP|SELECT)\b')"
    )


def any_injection_match(*exprs: str) -> str:
    """Build a predicate that is true if any expression matches both injection checks."""
    predicate = " OR ".join(
        f"({has_token(expr)} AND {matches_pattern(expr)})" for expr in exprs
    )
    return f"coalesce({predicate}, false)"


def distance_km(a: str, b: str) -> str:
    """Compute the haversine distance between two rows or structs with coordinates."""
    return f"""(2 * 6371 * asin(least(1, sqrt(
        sin(radians({b}.latitude - {a}.latitude) / 2) ** 2
        + cos(radians({a}.latitude)) * cos(radians({b}.latitude))
        * sin(radians({b}.longitude - {a}.longitude) / 2) ** 2))))"""


def where(table: str, condition: str) -> str:
    """Filter a table by a condition."""
    return f"(SELECT * FROM {table} WHERE {condition})"


def bronze_of(messages: str) -> str:
    """Add the date and hour partition columns to messages."""
    event_time = """epoch_ms(CASE WHEN timestamp BETWEEN -62135596800000 AND 253402300799999
        THEN timestamp END)"""
    return f"(SELECT *, {event_time}::DATE AS date, hour({event_time})::INTEGER AS hour FROM {messages})"


def silver_of(bronze: str, *extra_columns: str) -> str:
    """Clean bronze rows into the silver schema, passing `extra_columns` through."""
    return f"""(
        SELECT vin, trim(manufacturer) AS manufacturer, year, model, latitude, longitude,
            timestamp, velocity, frontLeftDoorState AS front_left_door_state,
            wipersState AS wipers_state, {GEAR} AS gear_position,
            driverSeatbeltState AS driver_seatbelt_state, {", ".join(["date", "hour", *extra_columns])}
        FROM {bronze} WHERE NOT {BLANK_VIN})"""


BRONZE = bronze_of("vehicle_messages")
SILVER = silver_of(BRONZE)
TIMED = where(SILVER, "timestamp IS NOT NULL")


def unpivot_columns(table: str, *columns: str) -> str:
    """Unpivot columns into rows of `column_name` and `field_value`, cast to string."""
    branches = [
        f"SELECT *, '{column}' AS column_name, {column}::VARCHAR AS field_value FROM {table}"
        for column in columns
    ]
    return f"({' UNION ALL '.join(branches)})"


IDENTITY_VALUES = unpivot_columns(BRONZE, "vin", "manufacturer", "model")
INJECTION_HITS = where(IDENTITY_VALUES, any_injection_match("field_value"))

# API responses parsed into `page`, a list of JSON objects (null for failed or malformed responses).
PAGES = """(
    SELECT * EXCLUDE (items),
        CASE WHEN len(list_filter(items, lambda e: json_type(e) = 'OBJECT')) = len(items)
            THEN items END AS page
    FROM (
        SELECT * EXCLUDE (parsed),
            CASE WHEN json_type(parsed) = 'ARRAY' THEN json_extract(parsed, '$[*]') END AS items
        FROM (SELECT *, CASE WHEN status_code < 400 AND json_valid(body) THEN body END AS parsed
              FROM api_responses)))"""
ELEMENTS = f"""(
    SELECT response_id, run_id, requested_at, unnest(page) AS element,
        generate_subscripts(page, 1)::INTEGER AS element_no
    FROM {PAGES})"""


def json_field(name: str, sql_type: str) -> str:
    """Extract a field of `element` as `sql_type`, or null if its JSON type is incompatible."""
    compatible_types = {
        "VARCHAR": "'VARCHAR', 'BIGINT', 'UBIGINT'",
        "BIGINT": "'BIGINT', 'UBIGINT'",
        "DOUBLE": "'DOUBLE', 'BIGINT', 'UBIGINT'",
        "BOOLEAN": "'BOOLEAN'",
    }[sql_type]
    return f"""CASE WHEN json_type(element, '$.{name}') IN ({compatible_types})
        THEN TRY_CAST(json_extract_string(element, '$.{name}') AS {sql_type}) END AS {name}"""


FETCHED = f"""(
    SELECT *, {", ".join(json_field(*field) for field in FIELD_TYPES.items())} FROM {ELEMENTS})"""
FAILED_RUNS = f"(SELECT run_id FROM {PAGES} WHERE page IS NULL)"
INGESTED = bronze_of(where(FETCHED, f"run_id NOT IN {FAILED_RUNS}"))

# Undeclared fields of ingested messages, flattened recursively. `steps` is the path to each value.
UNDECLARED_NODES = f"""(
    WITH RECURSIVE nodes(message, vin, timestamp, steps, node) AS (
        SELECT [response_id, element_no], vin, timestamp, []::VARCHAR[], element FROM {INGESTED}
        UNION ALL
        SELECT message, vin, timestamp, steps || [CASE WHEN json_type(node) = 'ARRAY'
            THEN (entry.key::INTEGER + 1)::VARCHAR ELSE entry.key END], entry.value
        FROM nodes, json_each(node) AS entry
        WHERE json_type(node) IN ('ARRAY', 'OBJECT')
            AND (len(steps) > 0 OR entry.key NOT IN {(*FIELD_TYPES, "date", "hour")})
        QUALIFY row_number() OVER (
            PARTITION BY message, steps, entry.key ORDER BY entry.id DESC) = 1)
    SELECT *, json_type(node) AS kind,
        CASE WHEN kind = 'VARCHAR' THEN node ->> '$' END AS text_value
    FROM nodes WHERE len(steps) > 0 AND json_type(node) <> 'NULL')"""


def latest(column: str) -> str:
    """Build an aggregate for the latest non-null value of a state column."""
    return f"""first({column} ORDER BY timestamp DESC NULLS FIRST, {column} DESC)
        FILTER ({column} IS NOT NULL) AS {column}"""


LAST_STATE = f"""max(timestamp) AS last_reported_timestamp,
    {latest("front_left_door_state")}, {latest("wipers_state")}"""


def last_state_of(silver: str) -> str:
    """Build the last-state report."""
    return f"(SELECT vin, {LAST_STATE} FROM {silver} GROUP BY vin)"


def hourly_ranks_of(silver: str) -> str:
    """Rank vehicles by peak velocity within each hour."""
    return f"""(
        SELECT vin, date, hour, max(velocity) AS top_velocity, row_number() OVER (
            PARTITION BY date, hour ORDER BY max(velocity) DESC NULLS LAST, vin) AS place
        FROM {silver} GROUP BY vin, date, hour)"""


def top_fastest_of(silver: str) -> str:
    """Build the report of the ten fastest vehicles per hour."""
    return f"""(SELECT vin, {DATE_HOUR} AS date_hour, top_velocity
        FROM {hourly_ranks_of(silver)} WHERE place <= 10)"""


# For integer velocities the threshold is a multiple of 0.1, so rounding only removes float error.
THRESHOLD = "round(2 * quantile_cont(velocity, 0.95), 1)"


def threshold_of(silver: str) -> str:
    """Build a scalar subquery for the velocity outlier threshold."""
    return f"(SELECT {THRESHOLD} FROM {silver})"


def anomalies_of(silver: str) -> str:
    """Build the anomaly report of velocity outliers and implausible model years."""
    return f"""(
        WITH vehicles AS (
            SELECT vin, min(manufacturer) AS manufacturer, min(model) AS model, min(year) AS year,
                max(velocity) AS top, {threshold_of(silver)} AS threshold
            FROM {silver} GROUP BY vin)
        SELECT vin, manufacturer, model, year, 'velocity_outlier' AS anomaly_type,
            printf('max velocity %d exceeds p95×2 threshold of %.1f', top, threshold) AS detail
        FROM vehicles WHERE top > threshold
        UNION ALL
        SELECT vin, manufacturer, model, year, 'implausible_year',
            printf('year %d predates public internet (1991)', year)
        FROM vehicles WHERE year < 1991)"""


def gold_of(silver: str, scope_filter: str = "true") -> str:
    """Union the rows of the gold reports that get written, labelled by a `report` column."""
    return f"""(
        WITH stored AS {silver},
        states AS {last_state_of("stored")},
        fastest AS {top_fastest_of(where("stored", scope_filter))},
        first_gate AS (FROM states WHERE last_reported_timestamp IS NULL),
        second_gate AS (FROM fastest WHERE top_velocity IS NULL)
        SELECT 'vin_last_state' AS report, * FROM states
        UNION ALL BY NAME
        SELECT 'top_fastest' AS report, * FROM fastest WHERE NOT EXISTS (FROM first_gate)
        UNION ALL BY NAME
        SELECT 'anomaly_report' AS report, vin, anomaly_type, detail FROM {anomalies_of("stored")}
        WHERE NOT EXISTS (FROM first_gate) AND NOT EXISTS (FROM second_gate))"""


def lake_totals_of(bronze: str, silver: str) -> str:
    """Compute totals for both layers and the 2026-03-16 gold reports (null if never written)."""
    return f"""(
        WITH cleaned AS {silver},
        gold AS {gold_of("(FROM cleaned)", "date = '2026-03-16'")},
        everything(dataset, vin, velocity) AS (
            SELECT 'bronze', vin, velocity FROM {bronze}
            UNION ALL SELECT 'silver', vin, velocity FROM cleaned
            UNION ALL SELECT report, vin, top_velocity FROM gold),
        totals AS (
            SELECT dataset, count(*) AS n, count(DISTINCT vin) AS vins,
                TRY_CAST(sum(velocity) AS BIGINT) AS velocity_sum
            FROM everything GROUP BY dataset),
        last_written AS (
            SELECT coalesce(min(CASE
                WHEN report = 'vin_last_state' AND last_reported_timestamp IS NULL THEN 1
                WHEN report = 'top_fastest' AND top_velocity IS NULL THEN 2 END), 3) FROM gold)
        SELECT dataset, CASE WHEN step <= (FROM last_written) THEN coalesce(n, 0) END AS row_count,
            CASE WHEN step <= (FROM last_written) THEN coalesce(vins, 0) END AS vin_count,
            velocity_sum
        FROM (VALUES ('bronze', 0), ('silver', 0), ('vin_last_state', 1), ('top_fastest', 2),
            ('anomaly_report', 3)) AS datasets(dataset, step)
        LEFT JOIN totals USING (dataset))"""


def bronze_with_ingested(condition: str = "true") -> str:
    """Union all bronze deliveries with the ingested messages that match `condition`."""
    columns = f"{FIELDS}, date, hour"
    return f"""(SELECT {columns} FROM {BRONZE}
        UNION ALL SELECT {columns} FROM {INGESTED} WHERE {condition})"""


def check_rows(violation_tables: dict[str, str]) -> str:
    """Build one result row per check from a mapping of check names to violation tables."""
    branches = [
        f"SELECT '{name}', count(*) FROM {table}"
        for name, table in violation_tables.items()
    ]
    return f"""(SELECT *, violations = 0 AS passed
        FROM ({" UNION ALL ".join(branches)}) AS checks(check_name, violations))"""


def report_checks_of(states: str, fastest: str) -> str:
    """Build the data quality check results for the last-state and fastest-vehicles reports."""
    return check_rows(
        {
            "no duplicate vins": f"(SELECT 1 FROM {states} GROUP BY vin HAVING count(*) > 1)",
            "no null last_reported_timestamp": where(
                states, "last_reported_timestamp IS NULL"
            ),
            "at most 10 rows per date_hour": f"""(
                SELECT 1 FROM {fastest} GROUP BY date_hour HAVING count(*) > 10)""",
            "no null top_velocity": where(fastest, "top_velocity IS NULL"),
        }
    )
