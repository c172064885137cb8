"""DuckDB SQL that states what each example returns. The tests compare the two."""

from smeltwork.customers.sql import (
    COVERAGE_COUNTS,
    COVERAGE_PERCENTAGES,
    KEYED_CTE,
    percentage,
    parse_integer,
)
from smeltwork.plans.sql import CHECK_TIME, GOLD_QUALITY_METRICS, LOAD_TIME
from smeltwork.releases.sql import (
    NOTES_CTE,
    PRIORITY,
    SECTIONS_CTE,
    clean_title,
    truncate_with_ellipsis,
    snippet,
    strip_markup,
)

TABLE_SCAN = "SELECT * FROM bronze_history"

TABLE_OVERWRITE = "SELECT DISTINCT * FROM release_notes"

TABLE_APPEND = "SELECT * FROM release_notes"

TRAILING_MONTHS = """
SELECT *, (date_trunc('month', as_of) - to_months(unnest([2, 1, 0])))::DATE AS month_start
FROM (SELECT site_id, max(fetched_at)::DATE AS as_of FROM page_fetches GROUP BY 1)
"""

ADD_AUDIT_COLUMNS = f"""
SELECT file_id, source_system, {LOAD_TIME} AS ingestion_timestamp, file_id || '.csv' AS source_file,
    '2025-04-01' AS ingestion_date, 'run-1' AS pipeline_run_id
FROM customer_files
"""

DROP_INVALID_KEYS = (
    "SELECT source_seq, customer_id FROM bronze_history WHERE customer_id <> ''"
)

CAST_COLUMNS = f"""
SELECT source_seq, {parse_integer("customer_id")} AS customer_id,
    {parse_integer("postcode", "BIGINT")} AS postcode, ingestion_timestamp::DATE AS ingestion_timestamp
FROM bronze_history
"""

COMPLETENESS_FLAGS = """
SELECT source_seq, coalesce(email, '') <> '' AS has_email, coalesce(phone, '') <> '' AS has_phone,
    has_email AND has_phone AND coalesce(customer_name, '') <> '' AS is_complete
FROM bronze_history
"""

STAMP_SNAPSHOT = f"SELECT *, {LOAD_TIME} AS snapshot_date, 'release_sites' AS snapshot_name FROM release_sites"

CONFORM_COLUMNS = """
SELECT date_text AS "Date", editor_category AS "Category", title AS "Update", month_start AS "Month"
FROM release_notes
"""

LABEL_FLAG = "SELECT note_id, if(editor_pick, 'Picked', 'Not picked') AS pick_status FROM release_notes"

STAGE_PRIORITY = rf"""
SELECT note_id, {PRIORITY} AS priority,
    if(regexp_matches(lower(title), 'generally available|\(ga\)'), 0, priority) AS lenient_priority
FROM release_notes
"""

ROW_COUNTS = (
    "SELECT site_id, month_start, count(*) AS n FROM release_notes GROUP BY 1, 2"
)

QUALITY_SUMMARY = """
SELECT pipeline_run_id, count(*) AS total_records, count(email) AS records_with_email,
    count(phone) AS records_with_phone, count(customer_name || email || phone) AS complete_records
FROM bronze_history GROUP BY 1
"""

COVERAGE_SUMMARY = f"""
WITH {KEYED_CTE}, counts AS (
    SELECT pipeline_run_id, count(DISTINCT customer_id) AS total_customers, count(*) AS total_records,
        {COVERAGE_COUNTS}
    FROM keyed GROUP BY 1
)
SELECT *, {COVERAGE_PERCENTAGES} FROM counts
"""

COMPLETENESS_BREAKDOWN = (
    f"SELECT profile_status, customer_count FROM ({GOLD_QUALITY_METRICS})"
)

CATEGORY_COUNTS = f"""
WITH {NOTES_CTE}
SELECT category, count(*) AS n,
    (row_number() OVER (ORDER BY count(*) DESC, min((month_start, note_id))))::INTEGER AS rank
FROM notes GROUP BY 1
"""

DEDUP_LATEST = """
SELECT * FROM validation_history
QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY check_timestamp DESC) = 1
"""

TOP_N_PER_GROUP = """
SELECT site_id, month_start, note_id, title,
    (row_number() OVER (PARTITION BY site_id, month_start ORDER BY note_id))::INTEGER AS rank
FROM release_notes QUALIFY rank <= 6
"""

GROUPS_WITHIN_BUDGET = f"""
SELECT * FROM ({ROW_COUNTS}) QUALIFY sum(n) OVER (PARTITION BY site_id ORDER BY month_start DESC) - n <= 20
"""

PREVIEW_ROWS = "SELECT * FROM bronze_history ORDER BY source_seq DESC LIMIT 5"

CLEAN_NAME = (
    "SELECT source_seq, trim(customer_name, ' ') AS customer_name FROM bronze_history"
)

NORMALIZE_EMAIL = (
    "SELECT source_seq, lower(trim(email, ' ')) AS email FROM bronze_history"
)

NORMALIZE_PHONE = "SELECT source_seq, regexp_replace(phone, '[^0-9]', '', 'g') AS phone FROM bronze_history"

STRIP_MARKUP = f"SELECT fetch_id, {strip_markup('html')} AS text FROM page_fetches"

CLEAN_TITLE = rf"""
SELECT note_id, {clean_title("title")} AS cleaned, {clean_title("plain")} AS without_latin1
FROM (SELECT *, regexp_replace(title, '[\x{{a0}}-\x{{ff}}]', '', 'g') AS plain FROM release_notes)
"""

TEXT_SNIPPET = f"SELECT table_name, check_timestamp, {snippet('error')} AS error_line FROM validation_history"

ELLIPSIZE = f"SELECT note_id, {truncate_with_ellipsis('title', 95)} AS short_title FROM release_notes"

SECTION_URL = f"""
WITH {SECTIONS_CTE}
SELECT DISTINCT site_id, month_start, anchor, base_url || lower(strftime(month_start, '/%Y/%B#')) || anchor AS url
FROM sections JOIN release_sites USING (site_id)
"""

DATE_LABELS = """
SELECT fetch_id, monthname(fetched_at) AS month_name_label, strftime(fetched_at, '%B %Y') AS month_label,
    strftime(fetched_at, '%b %y') AS short_month_label, strftime(fetched_at, '%B %d, %Y') AS day_label,
    strftime(fetched_at, '%b %d, %Y') AS short_day_label,
    strftime(fetched_at - INTERVAL 2 MONTH, '%B %Y') || ' - ' || month_label AS period_label
FROM page_fetches
"""

PERCENTAGE = f"""
SELECT table_name, {percentage("count(*) FILTER (status = 'OK')", "count(*)")} AS passed_pct
FROM validation_history GROUP BY 1
"""

RECONCILE_COUNTS = f"""
SELECT source_file, count(*) AS records, count({parse_integer("customer_id")}) AS with_key,
    records - with_key AS records_dropped, records_dropped / records * 100 AS drop_pct,
    records_dropped * 10 > records AS drop_warning
FROM bronze_history GROUP BY 1
"""

FRESHNESS = f"""
SELECT site_id, count(*) AS records, max(fetched_at) AS latest_fetch,
    date_diff('microsecond', latest_fetch, {CHECK_TIME}) / 1e6 / 3600 AS age_hours, age_hours > 168 AS is_stale
FROM page_fetches GROUP BY 1
"""
