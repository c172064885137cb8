"""DuckDB SQL that states what each batch job leaves in its table. The tests compare the two."""

from smeltwork.customers.sql import (
    COVERAGE_COUNTS,
    COVERAGE_PERCENTAGES,
    KEYED_CTE,
    LATEST_CTE,
    ORDER_BY_LATEST,
    parse_integer,
)
from smeltwork.quality.sql import CSV_LINES_CTE
from smeltwork.releases.sql import CATEGORY, NEWEST_FETCH_FIRST, PRIORITY, SECTIONS_CTE

LOAD_TIME = "TIMESTAMP '2025-04-01 03:00:00'"
CHECK_TIME = "TIMESTAMP '2025-04-01 04:00:00'"
WINDOW = "[DATE '2025-01-01', DATE '2025-02-01', DATE '2025-03-01']"

_IS_NEWEST_FETCH = (
    f"row_number() OVER (PARTITION BY site_id, month_start {NEWEST_FETCH_FIRST}) = 1"
)

CSV_MALFORMED_QUARANTINE = f"""
WITH {CSV_LINES_CTE}
SELECT file_id, line_no, coalesce(flaw, 'bad_key') AS reason, line FROM lines
WHERE flaw IS NOT NULL OR {parse_integer("fields[list_position(names, 'customer_id')]")} IS NULL
"""

SILVER_TRANSFORMATION = f"""
WITH {LATEST_CTE}
SELECT customer_id, customer_name, email, phone, has_email, has_phone, is_complete, ingestion_timestamp,
    {LOAD_TIME} AS silver_processed_timestamp
FROM latest
"""

SILVER_MASKED_EXPORT = f"""
WITH {LATEST_CTE}
SELECT customer_id, if(customer_name = '', '', left(customer_name, 1) || '***') AS name_masked,
    if(email = '', '', sha256('salt-1' || email)) AS email_hash,
    if(length(phone) <= 4, repeat('*', length(phone)), repeat('*', length(phone) - 4) || right(phone, 4))
        AS phone_masked,
    is_complete
FROM latest
"""

SILVER_DROPPED_ROWS = rf"""
WITH ranked AS (
    SELECT *, row_number() OVER w AS place, if(key IS NULL, NULL, first(source_seq) OVER w) AS kept_seq
    FROM (SELECT *, {parse_integer("customer_id")} AS key FROM bronze_history)
    WINDOW w AS (PARTITION BY key {ORDER_BY_LATEST})
)
SELECT source_seq, customer_id, source_file, CASE
    WHEN customer_id IS NULL THEN 'null_key'
    WHEN regexp_full_match(customer_id, '[ \t\n\v\f\r]*') THEN 'empty_key'
    WHEN key IS NULL THEN 'bad_key' WHEN source_seq = kept_seq THEN 'repeat' ELSE 'superseded' END AS reason,
    kept_seq
FROM ranked WHERE key IS NULL OR place > 1
"""

CUSTOMER_CHANGE_HISTORY = f"""
WITH {KEYED_CTE}, per_load AS (
    SELECT *, [customer_name, email, phone] AS profile FROM keyed
    QUALIFY row_number() OVER (PARTITION BY customer_id, ingestion_timestamp ORDER BY source_seq DESC) = 1
), versions AS (
    FROM per_load
    QUALIFY profile IS DISTINCT FROM lag(profile) OVER (PARTITION BY customer_id ORDER BY ingestion_timestamp)
)
SELECT customer_id, (row_number() OVER w)::INTEGER AS version_no, customer_name, email, phone,
    ingestion_timestamp AS valid_from, lead(ingestion_timestamp) OVER w AS valid_to
FROM versions WINDOW w AS (PARTITION BY customer_id ORDER BY ingestion_timestamp)
"""

GOLD_CUSTOMER_SUMMARY = f"""
WITH {LATEST_CTE}, counts AS (
    SELECT count(DISTINCT customer_id) AS total_customers, count(*) AS total_records, {COVERAGE_COUNTS} FROM latest
)
SELECT *, {COVERAGE_PERCENTAGES}, {LOAD_TIME} AS snapshot_date, 'customer_summary' AS metric_name FROM counts
"""

GOLD_QUALITY_METRICS = f"""
WITH {LATEST_CTE}
SELECT if(is_complete, 'Complete', 'Incomplete') AS profile_status, count(*) AS customer_count,
    {LOAD_TIME} AS snapshot_date
FROM latest GROUP BY 1
"""

DATA_QUALITY_CHECK = f"""
WITH {LATEST_CTE}, facts AS (
    SELECT (SELECT count(*) FROM bronze_history) AS bronze, count(*) AS silver,
        count(DISTINCT is_complete) AS statuses, max(ingestion_timestamp) AS loaded, max({LOAD_TIME}) AS processed
    FROM latest
)
SELECT unnest(['bronze_customers', 'silver_customers', 'gold_customer_summary', 'gold_quality_metrics'])
        AS table_name,
    'OK' AS status, unnest([bronze, silver, 1, statuses]) AS record_count,
    unnest([(SELECT count(*) FROM (DESCRIBE bronze_history)), 9, 10, 3]) AS column_count,
    {CHECK_TIME} AS check_timestamp, NULL::VARCHAR AS error, bronze - silver AS records_dropped,
    if(bronze = 0, 0, (bronze - silver) / bronze * 100) AS drop_pct, drop_pct > 10 AS drop_warning,
    loaded AS latest_bronze_ingestion, processed AS latest_silver_processing, 'Success' AS verdict
FROM facts
"""

MEDALLION_WITHDRAW_LOADS = f"""
WITH {LATEST_CTE}, bad AS (
    SELECT pipeline_run_id FROM bronze_history GROUP BY 1
    HAVING 2 * least(count(customer_name), count(email), count(phone)) < count(*)
), repaired AS (
    FROM keyed WHERE pipeline_run_id NOT IN (FROM bad)
    QUALIFY row_number() OVER (PARTITION BY customer_id {ORDER_BY_LATEST}) = 1
)
SELECT customer_id,
    CASE WHEN l.source_seq = r.source_seq THEN 'kept' WHEN r.source_seq IS NULL THEN 'removed' ELSE 'restored' END
        AS repair,
    r.customer_name, r.email, r.phone, r.is_complete, r.ingestion_timestamp,
    (SELECT count(*) FROM repaired) AS total_customers,
    (SELECT count(*) FROM repaired WHERE is_complete) AS complete_profiles
FROM latest l LEFT JOIN repaired r USING (customer_id)
"""

CUSTOMER_ERASURE = f"""
WITH {CSV_LINES_CTE}, {LATEST_CTE}, requested AS (
    SELECT {parse_integer("fields[list_position(names, 'customer_id')]")} AS key FROM lines
    WHERE lower(fields[list_position(names, 'opt_in')]) = 'false' AND key IS NOT NULL
), emails AS (
    SELECT email FROM keyed WHERE email <> '' GROUP BY 1 HAVING bool_and(customer_id IN (FROM requested))
), remaining AS (FROM latest WHERE customer_id NOT IN (FROM requested))
SELECT source_seq, customer_id, customer_name, email, phone, (SELECT count(*) FROM remaining) AS silver_records,
    (SELECT count(*) FROM remaining WHERE is_complete) AS complete_profiles
FROM (SELECT *, {parse_integer("customer_id")} AS own_key FROM bronze_history)
WHERE if(own_key IS NULL, coalesce(lower(trim(email, ' ')), '') NOT IN (FROM emails), own_key NOT IN (FROM requested))
"""

FETCH_RELEASE_PAGES = f"""
WITH wanted AS (SELECT site_id, base_url, unnest({WINDOW}) AS month_start FROM release_sites),
replies AS (FROM page_fetches QUALIFY {_IS_NEWEST_FETCH})
SELECT site_id, month_start, base_url || '/' || year(month_start) || '/' || lower(monthname(month_start)) AS url,
    status, if(fetch_id IS NULL, 'no reply', error) AS error,
    if(status = 200, length(html), NULL)::INTEGER AS html_length
FROM wanted LEFT JOIN replies USING (site_id, month_start)
"""

UPDATES_FEED = f"""
WITH {SECTIONS_CTE}
SELECT site_id, month_start, section_pos, title, date_text, description, {CATEGORY} AS category,
    monthname(month_start) AS month_name, url || '#' || anchor AS url
FROM sections
WHERE month_start IN {WINDOW} AND fetch_id IN (SELECT fetch_id FROM page_fetches QUALIFY {_IS_NEWEST_FETCH})
"""

UPDATES_DIGEST = f"""
WITH feed AS (SELECT *, {PRIORITY} AS priority FROM ({UPDATES_FEED})), categories AS (
    SELECT site_id, category, count(*) AS n,
        row_number() OVER (PARTITION BY site_id ORDER BY count(*) DESC, min((month_start, section_pos))) AS place
    FROM feed GROUP BY 1, 2
), months AS (
    SELECT site_id, unnest({WINDOW}) AS month_start FROM (SELECT DISTINCT site_id FROM feed)
), items AS (
    FROM feed QUALIFY row_number() OVER (PARTITION BY site_id, category ORDER BY month_start, section_pos) <= 6
), report(site_id, section, rank, label, n) AS (
    SELECT site_id, 'total', 1, 'January 2025 - March 2025', count(*) FROM feed GROUP BY 1
    UNION ALL
    SELECT site_id, 'category', place, category, n FROM categories
    UNION ALL
    SELECT site_id, 'month', month(month_start), strftime(month_start, '%B %Y'), count(section_pos)
    FROM months LEFT JOIN feed USING (site_id, month_start) GROUP BY site_id, month_start
    UNION ALL
    SELECT site_id, 'item', row_number() OVER (PARTITION BY site_id ORDER BY place, month_start, section_pos),
        title, place
    FROM items JOIN categories USING (site_id, category)
    UNION ALL
    SELECT site_id, 'highlight',
        row_number() OVER (PARTITION BY site_id ORDER BY priority, category, month_start, section_pos) AS place,
        title, priority
    FROM feed QUALIFY place <= 5
)
SELECT * REPLACE (rank::INTEGER AS rank) FROM report
"""

UPDATES_WEEKLY_RUNS = f"""
WITH {SECTIONS_CTE}, runs AS (SELECT DATE '2024-12-02' + 7 * range::INTEGER AS run_date FROM range(18)), seen AS (
    SELECT run_date, site_id, fetch_id, status FROM runs JOIN page_fetches
    ON fetched_at::DATE <= run_date AND date_diff('month', month_start, run_date) BETWEEN 0 AND 2
    QUALIFY row_number() OVER (PARTITION BY run_date, site_id, month_start {NEWEST_FETCH_FIRST}) = 1
), shown AS (
    SELECT *, run_date = min(run_date) OVER (PARTITION BY site_id, month_start, anchor) AS is_new,
        count(*) OVER (PARTITION BY run_date, site_id, category) AS category_size
    FROM seen JOIN (SELECT *, {CATEGORY} AS category, {PRIORITY} AS priority FROM sections) USING (site_id, fetch_id)
), found AS (
    SELECT run_date, site_id, count(*) AS total, count(DISTINCT (month_start, anchor)) FILTER (is_new) AS fresh,
        first(category ORDER BY category_size DESC, month_start, section_pos) AS top_category,
        first(title ORDER BY priority, category, month_start, section_pos) AS top_title,
        first(title ORDER BY priority, category, month_start, section_pos) FILTER (is_new) AS top_new_title
    FROM shown GROUP BY 1, 2
), outcomes AS (
    SELECT run_date, site_id, count(*)::INTEGER AS pages,
        (count(*) FILTER (status IS DISTINCT FROM 200))::INTEGER AS failed_pages
    FROM seen GROUP BY 1, 2
)
SELECT run_date, site_id, pages, failed_pages, coalesce(total, 0) AS total_updates, coalesce(fresh, 0) AS new_updates,
    top_category, top_title, top_new_title
FROM outcomes LEFT JOIN found USING (run_date, site_id)
"""

UNION_UPDATE_BATCHES = f"""
WITH {SECTIONS_CTE}
SELECT 'archive' AS batch, site_id, month_start, note_id, NULL::INTEGER AS section_pos,
    title, date_text, description, url
FROM release_notes
UNION ALL
SELECT 'fetched', site_id, month_start, NULL, section_pos, title, date_text, description, url || '#' || anchor
FROM sections WHERE fetch_id IN (SELECT fetch_id FROM page_fetches WHERE status = 200 QUALIFY {_IS_NEWEST_FETCH})
"""

UPDATES_MERGE_REFETCHES = f"""
WITH {SECTIONS_CTE}, sightings AS (
    FROM sections QUALIFY row_number() OVER (PARTITION BY fetch_id, anchor ORDER BY section_pos) = 1
), compared AS (
    SELECT *, title <> lag(title) OVER w OR description <> lag(description) OVER w AS revised,
        first(fetch_id) OVER (PARTITION BY site_id, month_start {NEWEST_FETCH_FIRST}) AS last_of_page
    FROM sightings WINDOW w AS (PARTITION BY site_id, month_start, anchor ORDER BY fetched_at, fetch_id)
)
SELECT site_id, month_start, anchor, first(title {NEWEST_FETCH_FIRST}) AS title,
    first(description {NEWEST_FETCH_FIRST}) AS description, min(fetched_at) AS first_seen,
    max(fetched_at) AS last_seen, count(*) FILTER (revised) AS revisions,
    NOT bool_or(fetch_id = last_of_page) AS withdrawn
FROM compared GROUP BY 1, 2, 3
"""
