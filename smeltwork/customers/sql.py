"""DuckDB SQL that states what each customer query returns. The tests compare the two."""


def parse_integer(text: str, data_type: str = "INTEGER") -> str:
    """Signed ASCII digits as a number. DuckDB's own cast would also take `7.9`."""
    digits = (
        rf"regexp_extract({text}, '^[ \t\n\v\f\r]*([+-]?[0-9]+)[ \t\n\v\f\r]*$', 1)"
    )
    return f"try_cast({digits} AS {data_type})"


def percentage(part: str, whole: str) -> str:
    """To two places by way of the double's shortest text, so that a written half goes up."""
    return f"round((({part}) / nullif({whole}, 0) * 100)::VARCHAR::DECIMAL(38, 24), 2)::DOUBLE"


KEYED_CTE = f"""
keyed AS (
    FROM (
        SELECT * REPLACE (
            {parse_integer("customer_id")} AS customer_id,
            trim(customer_name, ' ') AS customer_name,
            lower(trim(email, ' ')) AS email,
            regexp_replace(phone, '[^0-9]', '', 'g') AS phone
        ),
        email IS NOT NULL AS has_email,
        phone IS NOT NULL AS has_phone,
        customer_name IS NOT NULL AND email IS NOT NULL AND phone IS NOT NULL AS is_complete
        FROM bronze_history
    ) WHERE customer_id IS NOT NULL
)"""

ORDER_BY_LATEST = "ORDER BY ingestion_timestamp DESC, source_seq DESC"

LATEST_CTE = f"{KEYED_CTE}, latest AS (FROM keyed QUALIFY row_number() OVER (PARTITION BY customer_id {ORDER_BY_LATEST}) = 1)"

COVERAGE_COUNTS = """
count(*) FILTER (has_email) AS customers_with_email,
count(*) FILTER (has_phone) AS customers_with_phone,
count(*) FILTER (is_complete) AS complete_profiles"""

COVERAGE_PERCENTAGES = f"""
{percentage("customers_with_email", "total_customers")} AS email_coverage_pct,
{percentage("customers_with_phone", "total_customers")} AS phone_coverage_pct,
{percentage("complete_profiles", "total_customers")} AS completeness_pct"""

QUALITY_SUMMARY_BLANKS = f"""
WITH {LATEST_CTE}
SELECT false AS blank_is_null, count(*) AS total_records, count(email) AS records_with_email,
    count(phone) AS records_with_phone, count(*) FILTER (is_complete) AS complete_records
FROM latest
UNION ALL
SELECT true, count(*), count(*) FILTER (email <> ''), count(*) FILTER (phone <> ''),
    count(*) FILTER (customer_name <> '' AND email <> '' AND phone <> '')
FROM latest
"""

COVERAGE_BY_TERRITORY_SEGMENT = f"""
WITH {LATEST_CTE}, counts AS (
    SELECT ['both', 'territory', 'segment', 'all'][grouping(territory, segment) + 1] AS level,
        territory, segment, count(*) AS total_customers, {COVERAGE_COUNTS}
    FROM latest GROUP BY CUBE (territory, segment) HAVING count(*) > 0
)
SELECT *, {COVERAGE_PERCENTAGES} FROM counts
"""

COVERAGE_DAILY_BACKFILL = f"""
WITH {KEYED_CTE}, days AS (
    SELECT unnest(generate_series(
        min(ingestion_timestamp)::DATE, max(ingestion_timestamp)::DATE, INTERVAL 1 DAY
    ))::DATE AS snapshot_day FROM bronze_history
), snapshots AS (
    FROM days LEFT JOIN keyed ON ingestion_timestamp::DATE <= snapshot_day
    QUALIFY row_number() OVER (PARTITION BY snapshot_day, customer_id {ORDER_BY_LATEST}) = 1
), counts AS (
    SELECT snapshot_day, count(customer_id) AS total_customers, {COVERAGE_COUNTS} FROM snapshots GROUP BY 1
)
SELECT *, {COVERAGE_PERCENTAGES} FROM counts
"""

FRESHNESS_BY_TERRITORY = f"""
WITH {LATEST_CTE}
SELECT territory, count(*) AS customers, max(ingestion_timestamp) AS latest_ingestion,
    max(updated_at) AS latest_update,
    date_diff('microsecond', latest_ingestion, TIMESTAMP '2025-04-01 04:00:00') / 1e6 / 3600 AS age_hours,
    age_hours > 48 AS is_stale
FROM latest GROUP BY territory
"""

SILVER_SNAPSHOT_DIFF = f"""
WITH {LATEST_CTE}, earlier AS (
    FROM keyed WHERE ingestion_timestamp < TIMESTAMP '2025-03-01'
    QUALIFY row_number() OVER (PARTITION BY customer_id {ORDER_BY_LATEST}) = 1
), compared AS (
    SELECT customer_id, 'changed' AS change_type,
        n.customer_name IS DISTINCT FROM o.customer_name AS name_changed,
        n.email IS DISTINCT FROM o.email AS email_changed,
        n.phone IS DISTINCT FROM o.phone AS phone_changed,
        o.is_complete AS was_complete, n.is_complete
    FROM latest n JOIN earlier o USING (customer_id)
)
FROM compared WHERE name_changed OR email_changed OR phone_changed
UNION ALL
SELECT customer_id, 'added', NULL, NULL, NULL, NULL, is_complete FROM latest ANTI JOIN earlier USING (customer_id)
"""

CUSTOMER_BEST_RECORD = f"""
WITH {LATEST_CTE}, best AS (
    SELECT customer_id,
        first(customer_name {ORDER_BY_LATEST}) FILTER (customer_name <> '') AS customer_name,
        first(email {ORDER_BY_LATEST}) FILTER (email <> '') AS email,
        first(phone {ORDER_BY_LATEST}) FILTER (phone <> '') AS phone
    FROM keyed GROUP BY 1
)
SELECT b.*,
    (b.customer_name IS NOT NULL AND coalesce(l.customer_name, '') = '')::INTEGER
    + (b.email IS NOT NULL AND coalesce(l.email, '') = '')::INTEGER
    + (b.phone IS NOT NULL AND coalesce(l.phone, '') = '')::INTEGER AS recovered_fields,
    b.customer_name IS NOT NULL AND b.email IS NOT NULL AND b.phone IS NOT NULL AS is_complete
FROM best b JOIN latest l USING (customer_id)
"""

DOUBTFUL_SURVIVORS = f"""
WITH {LATEST_CTE}
SELECT customer_id, l.source_seq AS kept_seq,
    count(DISTINCT r.source_seq) FILTER (r.ingestion_timestamp = l.ingestion_timestamp) AS tied_rivals,
    count(DISTINCT r.source_seq) FILTER (r.updated_at > l.updated_at) AS newer_rivals
FROM latest l JOIN keyed r USING (customer_id)
WHERE r.customer_name IS DISTINCT FROM l.customer_name
    OR r.email IS DISTINCT FROM l.email OR r.phone IS DISTINCT FROM l.phone
GROUP BY 1, 2 HAVING tied_rivals > 0 OR newer_rivals > 0
"""

SHARED_CONTACTS = f"""
WITH {LATEST_CTE}, contacts AS (
    SELECT 'email' AS contact_type, email AS contact, customer_id FROM latest
    UNION ALL SELECT 'phone', phone, customer_id FROM latest
)
SELECT contact_type, contact, count(*) AS customer_count,
    min(customer_id) AS first_customer_id, max(customer_id) AS last_customer_id
FROM contacts WHERE contact <> '' GROUP BY 1, 2 HAVING count(*) > 1
"""

# DuckDB's levenshtein counts bytes, so a pair's letters are first numbered with one byte each.
SIMILAR_NAME_PAIRS = f"""
WITH {LATEST_CTE}, people AS (
    SELECT customer_id, postcode, string_split(lower(customer_name), '') AS letters
    FROM latest WHERE customer_name <> '' AND postcode <> ''
), pairs AS (
    SELECT a.customer_id AS left_id, b.customer_id AS right_id, postcode,
        a.letters AS x, b.letters AS y, list_sort(list_distinct(a.letters || b.letters)) AS alphabet
    FROM people a JOIN people b USING (postcode)
    WHERE a.customer_id < b.customer_id AND abs(len(a.letters) - len(b.letters)) <= 2
)
SELECT left_id, right_id, postcode, levenshtein(
    array_to_string([chr(list_position(alphabet, c)) FOR c IN x], ''),
    array_to_string([chr(list_position(alphabet, c)) FOR c IN y], '')
)::INTEGER AS distance
FROM pairs WHERE distance <= 2
"""

CUSTOMER_IDENTITY_CLUSTERS = f"""
WITH RECURSIVE {KEYED_CTE}, held AS (
    SELECT 'email ' || email AS contact, customer_id FROM keyed WHERE email <> ''
    UNION SELECT 'phone ' || phone, customer_id FROM keyed WHERE phone <> ''
), personal AS (
    FROM held QUALIFY count(*) OVER (PARTITION BY contact) <= 20
), links AS (
    SELECT DISTINCT a.customer_id AS a, b.customer_id AS b FROM personal a JOIN personal b USING (contact)
), reach(customer_id, other) AS (
    SELECT customer_id, customer_id FROM keyed
    UNION SELECT customer_id, b FROM reach JOIN links ON a = other
)
SELECT customer_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY 1
"""
