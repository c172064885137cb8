"""DuckDB SQL that states what each exact quality query returns. The tests compare the two."""

from smeltwork.customers.sql import parse_integer

# Every non-blank line of the landed files, split into fields; line 1 is the header.
CSV_LINES_CTE = r"""
numbered AS (
    SELECT file_id, landed_at, unnest(lines) AS line, generate_subscripts(lines, 1)::INTEGER AS line_no
    FROM (SELECT *, regexp_split_to_array(content, '\r?\n') AS lines FROM customer_files)
), split AS (
    SELECT *, regexp_extract_all(line || ',', '("(?:[^"\\]|\\.)*"[^,]*|[^,]*),', 1) AS raw
    FROM numbered WHERE NOT regexp_full_match(line, '[\x00-\x20]*')
), parsed AS (
    SELECT * EXCLUDE (raw),
        len([f FOR f IN raw IF f LIKE '"%' AND NOT regexp_matches(f, '^"(?:[^"\\]|\\.)*"')]) > 0 AS open_quote,
        [if(f LIKE '"%"', regexp_replace(f[2:-2], '\\(["\\])', '\1', 'g'), f) FOR f IN raw] AS fields
    FROM split
), lines AS (
    SELECT l.*, h.fields AS names, CASE
        WHEN l.line = h.line THEN 'repeated_header'
        WHEN l.open_quote THEN 'open_quote'
        WHEN len(l.fields) < len(h.fields) THEN 'too_few_fields'
        WHEN len(l.fields) > len(h.fields) THEN 'too_many_fields'
    END AS flaw
    FROM parsed l JOIN parsed h ON h.file_id = l.file_id AND h.line_no = 1 WHERE l.line_no > 1
)"""

LOG_CTE = r"""
log AS (
    SELECT DISTINCT *, regexp_extract(table_name, '(?s)^(.*)\.', 1) AS namespace,
        regexp_extract(table_name, '[^.]*$') AS layer, check_timestamp::DATE AS check_date
    FROM validation_history
)"""

_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"

CSV_SCHEMA_INFERENCE = rf"""
WITH {CSV_LINES_CTE}, cells AS (
    FROM (SELECT unnest(names) AS column_name, unnest(fields) AS v FROM lines WHERE flaw IS NULL) WHERE v <> ''
), typed AS (
    SELECT column_name, count(*) AS value_count,
        count(*) FILTER (regexp_full_match(v, '0[0-9]+')) AS leading_zero_count,
        CASE
            WHEN bool_and(regexp_full_match(v, '[+-]?[0-9]+') AND try_cast(v AS INTEGER) IS NOT NULL) THEN 'int'
            WHEN bool_and(regexp_full_match(v, '[+-]?[0-9]+') AND try_cast(v AS BIGINT) IS NOT NULL)
                THEN 'bigint'
            WHEN bool_and(regexp_full_match(v, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')) THEN 'double'
            WHEN bool_and(lower(v) IN ('true', 'false')) THEN 'boolean'
            WHEN bool_and(regexp_full_match(v, '{_DATE_PATTERN}') AND try_cast(v AS DATE) IS NOT NULL) THEN 'date'
            WHEN bool_and(regexp_full_match(v, '{_DATE_PATTERN}( \d\d:\d\d:\d\d)?') AND try_cast(v AS TIMESTAMP) IS NOT NULL)
                THEN 'timestamp'
        END AS inferred_type
    FROM cells GROUP BY 1
), named AS (
    SELECT column_name, count(DISTINCT file_id) AS file_count
    FROM (SELECT file_id, unnest(fields) AS column_name FROM parsed WHERE line_no = 1) GROUP BY 1
)
SELECT column_name, coalesce(inferred_type, 'string') AS inferred_type, file_count,
    coalesce(value_count, 0) AS value_count, coalesce(leading_zero_count, 0) AS leading_zero_count
FROM named LEFT JOIN typed USING (column_name)
"""

REDELIVERED_FILES = """
SELECT file_id, first(file_id) OVER w AS original_file_id, (row_number() OVER w)::INTEGER AS delivery_no,
    date_diff('microsecond', first(landed_at) OVER w, landed_at) // 1000000 AS delay_seconds
FROM customer_files WHERE content <> ''
WINDOW w AS (PARTITION BY content ORDER BY landed_at, file_id) QUALIFY delivery_no > 1
"""

INGESTION_STATS = """
SELECT if(grouping(ingestion_date) = 1, 'all', 'day') AS scope, ingestion_date, count(*) AS total_records,
    count(DISTINCT source_file) AS source_files, count(DISTINCT pipeline_run_id) AS runs,
    min(ingestion_timestamp) AS first_ingestion, max(ingestion_timestamp) AS last_ingestion
FROM bronze_history GROUP BY ROLLUP (ingestion_date)
"""

NULL_PROFILE = r"""SELECT count(*) - count(COLUMNS(*)) AS "\0" FROM bronze_history"""

DUPLICATE_COUNT = " UNION ALL ".join(
    f"""
    SELECT '{key_set}' AS key_set, coalesce(sum(n), 0)::BIGINT AS total_records, count(*) AS distinct_keys,
        coalesce(sum(n - 1), 0)::BIGINT AS duplicates, coalesce(max(n), 0) AS largest_group
    FROM (SELECT {columns}, count(*) AS n FROM bronze_history GROUP BY ALL)
    """
    for key_set, columns in [
        ("customer", "customer_id"),
        ("customer_in_run", "customer_id, pipeline_run_id"),
        ("whole_row", "*"),
    ]
)

VALIDATE_SCHEMA = rf"""
WITH expected(column_name, expected_type) AS (
    VALUES ('customer_id', 'int'), ('customer_name', 'string'), ('email', 'string'), ('phone', 'string'),
        ('signup_date', 'date'), ('credit_limit', 'decimal'), ('opt_in', 'boolean')
), found AS (
    SELECT column_name, true AS is_found FROM (DESCRIBE bronze_history)
), cells AS (
    SELECT column_name, regexp_replace(v, '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g') AS v
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM bronze_history) ON COLUMNS(*) INTO NAME column_name VALUE v)
)
SELECT column_name,
    CASE WHEN expected_type IS NULL THEN 'extra' WHEN is_found THEN 'present' ELSE 'missing' END AS presence,
    expected_type,
    if(presence = 'present', count(v), NULL) AS checked_values,
    if(presence = 'present', count(v) FILTER (NOT CASE expected_type
        WHEN 'int' THEN {parse_integer("v")} IS NOT NULL
        WHEN 'date' THEN regexp_full_match(v, '{_DATE_PATTERN}') AND try_cast(v AS DATE) IS NOT NULL
        WHEN 'decimal' THEN regexp_full_match(v, '[+-]?[0-9]+(\.[0-9]+)?')
        ELSE true END), NULL) AS bad_values
FROM expected FULL JOIN found USING (column_name) LEFT JOIN cells USING (column_name)
GROUP BY column_name, expected_type, is_found
"""

RECONCILE_COUNTS_BY_RUN = f"""
SELECT pipeline_run_id, count(*) AS bronze_records,
    count(DISTINCT {parse_integer("customer_id")}) AS silver_records,
    bronze_records - silver_records AS records_dropped, records_dropped / bronze_records * 100 AS drop_pct,
    records_dropped * 10 > bronze_records AS drop_warning
FROM bronze_history GROUP BY 1
"""

NULL_RATE_DRIFT = """
WITH daily AS (
    UNPIVOT (
        SELECT ingestion_timestamp::DATE AS load_date, count(*) AS records,
            count(*) - count(customer_id) AS customer_id, count(*) - count(customer_name) AS customer_name,
            count(*) - count(email) AS email, count(*) - count(phone) AS phone
        FROM bronze_history GROUP BY 1
    ) ON customer_id, customer_name, email, phone INTO NAME column_name VALUE null_count
)
SELECT d.load_date, d.column_name, d.records, d.null_count, d.null_count / d.records AS null_rate,
    sum(b.null_count) / sum(b.records) AS baseline_rate,
    coalesce(10 * (d.null_count * sum(b.records) - sum(b.null_count) * d.records) > d.records * sum(b.records),
        false) AS drifted
FROM daily d LEFT JOIN daily b ON b.column_name = d.column_name AND d.load_date - b.load_date BETWEEN 1 AND 7
GROUP BY 1, 2, 3, 4
"""

QUALITY_VERDICTS = f"""
WITH {LOG_CTE}, last_checks AS (
    FROM log QUALIFY row_number() OVER (PARTITION BY table_name, check_date ORDER BY check_timestamp DESC) = 1
), days AS (
    SELECT namespace, check_date, count(*) AS tables_checked, count(*) FILTER (status <> 'OK') AS tables_failed,
        max(record_count) FILTER (status = 'OK' AND layer = 'bronze_customers') AS bronze,
        max(record_count) FILTER (status = 'OK' AND layer = 'silver_customers') AS silver
    FROM last_checks GROUP BY 1, 2
)
SELECT * EXCLUDE (bronze, silver), if(tables_failed = 0, 'Success', 'Failed') AS verdict,
    CASE WHEN silver IS NULL THEN NULL WHEN bronze <= 0 THEN 0 ELSE (bronze - silver) / bronze * 100 END
        AS drop_pct,
    coalesce(drop_pct > 10, false) AS drop_warning
FROM days
"""

VALIDATION_OUTAGES = f"""
WITH {LOG_CTE}, failures AS (
    SELECT f.*, (
        SELECT min(check_timestamp) FROM log p
        WHERE p.table_name = f.table_name AND p.status = 'OK' AND p.check_timestamp > f.check_timestamp
    ) AS recovered_at
    FROM log f WHERE status <> 'OK'
)
SELECT table_name, min(check_timestamp) AS started_at, max(check_timestamp) AS last_failed_at,
    count(*) AS failed_checks, first(error ORDER BY check_timestamp) AS first_error, recovered_at
FROM failures GROUP BY table_name, recovered_at
"""

RECORD_COUNT_ANOMALIES = f"""
WITH {LOG_CTE}, compared AS (
    SELECT table_name, check_timestamp, record_count,
        if(count(*) OVER w >= 3, median(record_count) OVER w, NULL) AS baseline,
        coalesce(column_count - last(column_count) OVER w, 0) AS column_change
    FROM log WHERE status = 'OK'
    WINDOW w AS (PARTITION BY table_name ORDER BY check_timestamp ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT * EXCLUDE (column_change),
    CASE WHEN record_count < baseline / 2 THEN 'drop' WHEN record_count > baseline * 1.5 THEN 'jump'
        ELSE 'none' END AS size_change,
    column_change
FROM compared WHERE size_change <> 'none' OR column_change <> 0
"""

MISSED_DAILY_RUNS = f"""
WITH {LOG_CTE}, due AS (
    SELECT namespace,
        unnest(generate_series(min(check_date), (SELECT max(check_date) FROM log), INTERVAL 1 DAY))::DATE
        AS check_date
    FROM log GROUP BY 1
), missed AS (
    SELECT *, check_date - (row_number() OVER (PARTITION BY namespace ORDER BY check_date))::INTEGER AS stretch
    FROM due ANTI JOIN log USING (namespace, check_date)
)
SELECT namespace, min(check_date) AS first_missed, max(check_date) AS last_missed,
    count(*)::INTEGER AS missed_days, max(check_date) = (SELECT max(check_date) FROM log) AS still_missing
FROM missed GROUP BY namespace, stretch
"""
