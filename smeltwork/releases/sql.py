"""DuckDB SQL that states what each release-notes query returns. The tests compare the two."""

_WHITESPACE_PATTERN = r"[\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def strip_whitespace(text: str) -> str:
    """Without Unicode white space at either end."""
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def strip_markup(html: str) -> str:
    """Without comments and tags."""
    return f"regexp_replace(regexp_replace({html}, '<!--[^>]*-->', '', 'g'), '<[^>]*>', '', 'g')"


def clean_title(html: str) -> str:
    """Without markup, invisible characters and outer white space."""
    invisible = r"[\x{80}-\x{9f}\x{200b}-\x{200f}\x{2028}-\x{202e}]"
    return strip_whitespace(
        f"regexp_replace({strip_markup(html)}, '{invisible}', '', 'g')"
    )


def snippet(html: str) -> str:
    """As one line of at most 250 characters."""
    return f"left(regexp_replace({strip_whitespace(strip_markup(html))}, '{_WHITESPACE_PATTERN}+', ' ', 'g'), 250)"


def truncate_with_ellipsis(text: str, width: int) -> str:
    """Cut to `width`, with dots where something was cut."""
    return f"left({text}, {width}) || if(length({text}) > {width}, '...', '')"


def _substring_after(text: str, mark: str) -> str:
    return f"if(contains({text}, '{mark}'), substr({text}, strpos({text}, '{mark}') + {len(mark)}), NULL)"


def _first_paragraph(text: str) -> str:
    return f"regexp_split_to_array({text}, '</p>|<p>')[1]"


def _parse_month_name_date(text: str, month_format: str) -> str:
    day = f"try_strptime({text}, '{month_format} %d, %Y')::DATE"
    return f"""CASE WHEN regexp_full_match({text}, '[A-Za-z]+ [0-9]{{1,2}}, [0-9]{{4}}')
        AND lower(strftime({day}, '{month_format}')) = lower(split_part({text}, ' ', 1)) THEN {day} END"""


_KEYWORD_MATCH = "contains(lower(title), keyword)"
_KEYWORD_WORD_MATCH = (
    r"regexp_matches(lower(title), '(^|\W)' || regexp_escape(keyword) || '(\W|$)')"
)

CATEGORY = f"coalesce((SELECT arg_min(r.category, rule_id) FROM category_rules r WHERE {_KEYWORD_MATCH}), 'Other')"

PRIORITY = """CASE
    WHEN lower(title) LIKE '%generally available%' AND lower(title) NOT LIKE '%ga%' THEN 0
    WHEN lower(title) LIKE '%public preview%' THEN 1 WHEN lower(title) LIKE '%beta%' THEN 2 ELSE 3 END"""

NOTES_CTE = f"notes AS (SELECT *, {CATEGORY} AS category, {PRIORITY} AS priority FROM release_notes)"

_PRIORITY_ORDER = "priority, category, month_start, note_id"

SECTIONS_CTE = rf"""
pieces AS (
    SELECT * EXCLUDE (html, parts), unnest(parts) AS piece, generate_subscripts(parts, 1)::INTEGER AS section_pos
    FROM (SELECT *, string_split(html, '<h2')[2:] AS parts FROM page_fetches WHERE status = 200)
), cut AS (
    SELECT *, split_part(piece, '>', 1) AS attributes, {_substring_after("piece", ">")} AS from_title,
        split_part(from_title, '</h2>', 1) AS raw_title, {_substring_after("from_title", "</h2>")} AS after_title,
        {_substring_after("after_title", "<strong>")} AS from_date, split_part(from_date, '</strong>', 1) AS raw_date,
        {_substring_after("from_date", "</strong>")} AS after_date, {_first_paragraph(_substring_after("after_date", "<p>"))} AS raw_text
    FROM pieces
), sections AS (
    SELECT fetch_id, site_id, month_start, url, fetched_at, section_pos,
        trim(regexp_extract(attributes, '\sid=("[^"]*"|''[^'']*''|\S*)', 1), '"''') AS anchor,
        {clean_title("raw_title")} AS title, {strip_whitespace("raw_date")} AS date_text,
        {snippet("raw_text")} AS description
    FROM cut
    WHERE regexp_matches(attributes, '^\s') AND regexp_matches(attributes, '\sid=')
        AND regexp_matches(after_title, '^{_WHITESPACE_PATTERN}*<p><strong>')
        AND regexp_matches(after_date, '^</p>{_WHITESPACE_PATTERN}*<p>')
        AND raw_title <> '' AND raw_date <> '' AND raw_text <> ''
)"""

NEWEST_FETCH_FIRST = "ORDER BY fetched_at DESC, fetch_id DESC"

CATEGORY_SIZES_CTE = """
sizes AS (
    SELECT site_id, category, count(*) AS n, (row_number() OVER (
        PARTITION BY site_id ORDER BY count(*) DESC, min((month_start, note_id))
    ))::INTEGER AS rank
    FROM notes GROUP BY 1, 2
)"""

EXTRACT_SECTIONS = f"""
WITH {SECTIONS_CTE} SELECT fetch_id, section_pos, anchor, title, date_text, description FROM sections
"""

EXTRACT_PAGE_HEADLINES = f"""
WITH pieces AS (
    SELECT page_id, unnest(parts) AS piece, generate_subscripts(parts, 1)::INTEGER AS section_pos
    FROM (SELECT page_id, string_split(html, '<h1')[2:] AS parts FROM pages)
), cut AS (
    SELECT *, {_substring_after("piece", ">")} AS from_title, {_substring_after("from_title", "</h1>")} AS after_title FROM pieces
)
SELECT page_id, section_pos, {clean_title("split_part(from_title, '</h1>', 1)")} AS title,
    {snippet(_first_paragraph(_substring_after("after_title", "<p>")))} AS description
FROM cut WHERE after_title IS NOT NULL
"""

FETCH_YIELD_AUDIT = f"""
WITH {SECTIONS_CTE}, found AS (SELECT fetch_id, count(*) AS n FROM sections GROUP BY 1)
SELECT site_id, month_start, count(*) AS fetches, count(*) FILTER (status = 200) AS ok_fetches,
    count(*) FILTER (status BETWEEN 300 AND 399) AS redirects, fetches - ok_fetches - redirects AS failures,
    coalesce(sum(len(string_split(html, '<h2')) - 1) FILTER (status = 200), 0)::BIGINT AS headings,
    coalesce(sum(n), 0)::BIGINT AS sections, count(*) FILTER (status = 200 AND n IS NULL) AS empty_pages,
    coalesce(sum(n), 0) / nullif(headings, 0) * 100 AS yield_pct
FROM page_fetches LEFT JOIN found USING (fetch_id) GROUP BY 1, 2
"""

RESOLVE_REDIRECTS = f"""
WITH RECURSIVE states AS (
    SELECT url, status, if(status BETWEEN 300 AND 399, redirect_url, NULL) AS target
    FROM page_fetches QUALIFY row_number() OVER (PARTITION BY url {NEWEST_FETCH_FIRST}) = 1
), walk(url, visited, reached) AS (
    SELECT url, [url], target FROM states WHERE target IS NOT NULL
    UNION ALL
    SELECT w.url, list_append(visited, reached), target FROM walk w JOIN states s ON s.url = reached
    WHERE target IS NOT NULL AND NOT list_contains(visited, reached)
), ends AS (
    SELECT url, if(list_contains(visited, reached), NULL, reached) AS final_url, len(visited) AS steps
    FROM walk QUALIFY steps = max(steps) OVER (PARTITION BY url)
)
SELECT e.url,
    CASE WHEN final_url IS NULL THEN 'loop' WHEN s.url IS NULL THEN 'unknown' ELSE 'resolved' END AS outcome,
    final_url, if(final_url IS NULL, NULL, steps)::INTEGER AS hops, s.status AS final_status
FROM ends e LEFT JOIN states s ON s.url = final_url
"""

CLASSIFY_KEYWORDS = f"""
WITH {NOTES_CTE}
SELECT DISTINCT note_id, category,
    (SELECT arg_min(keyword, rule_id) FROM category_rules WHERE {_KEYWORD_MATCH}) AS keyword,
    coalesce((SELECT arg_min(r.category, rule_id) FROM category_rules r WHERE {_KEYWORD_MATCH} AND {_KEYWORD_WORD_MATCH}), 'Other')
        AS whole_word_category,
    priority
FROM notes
"""

PARSE_DATE_TEXT = f"""
WITH read AS (
    SELECT note_id, month_start, trim(date_text, ' ') AS t,
        {_parse_month_name_date("t", "%B")} AS long, {_parse_month_name_date("t", "%b")} AS short,
        if(regexp_full_match(t, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}'), try_cast(t AS DATE), NULL) AS iso
    FROM release_notes
)
SELECT DISTINCT note_id, coalesce(long, short, iso) AS published_on,
    CASE WHEN long IS NOT NULL THEN 'long' WHEN short IS NOT NULL THEN 'short' WHEN iso IS NOT NULL THEN 'iso'
        WHEN t <> '' THEN 'unreadable' ELSE 'missing' END AS date_form,
    strftime(published_on, '%Y-%m') <> strftime(month_start, '%Y-%m') AS outside_month
FROM read
"""

DETAIL_LISTING = f"""
WITH {NOTES_CTE}, dated AS (SELECT *, {_parse_month_name_date("date_text", "%B")} AS published_on FROM notes)
SELECT row_number() OVER (ORDER BY published_on DESC NULLS LAST, month_start, note_id) AS row_no,
    note_id, date_text, published_on, category, title, monthname(month_start) AS month_name
FROM dated
"""

GROUP_ITEMS = f"""
WITH {NOTES_CTE}
SELECT site_id, month_start, category, count(*) AS n,
    (row_number() OVER (PARTITION BY site_id, month_start ORDER BY count(*) DESC, min(note_id)))::INTEGER
        AS group_rank,
    list(struct_pack(note_id, title, date_text) ORDER BY note_id) AS updates
FROM notes GROUP BY 1, 2, 3
"""

CATEGORY_PAGES = f"""
WITH {NOTES_CTE}, paged AS (
    SELECT *, (row_number() OVER (PARTITION BY site_id, category ORDER BY month_start, note_id) + 49) // 50 AS part
    FROM notes
)
SELECT site_id, category, part, list(struct_pack(month_start, note_id, title) ORDER BY month_start, note_id) AS updates
FROM paged GROUP BY 1, 2, 3
"""

ONE_PAGER_LISTING = f"""
WITH {NOTES_CTE}, {CATEGORY_SIZES_CTE}, shown AS (
    FROM sizes s WHERE 930 >= (
        SELECT coalesce(sum(60 + 28 * least(n, 7)), 0) FROM sizes e WHERE e.site_id = s.site_id AND e.rank < s.rank
    )
)
SELECT site_id, category, rank AS category_rank, n AS category_size,
    (row_number() OVER (PARTITION BY site_id, category ORDER BY month_start, note_id))::INTEGER AS item_rank,
    note_id, {truncate_with_ellipsis("title", 95)} AS short_title, left(replace(date_text, ',', ''), 12) AS short_date,
    greatest(n - 6, 0) AS more_count
FROM notes JOIN shown USING (site_id, category) QUALIFY item_rank <= 6
"""

POSTER_HIGHLIGHTS = f"""
WITH {NOTES_CTE}
SELECT (row_number() OVER (ORDER BY {_PRIORITY_ORDER}))::INTEGER AS rank, note_id, site_id, priority, category,
    {truncate_with_ellipsis("title", 80)} AS short_title, left(date_text, 12) AS short_date
FROM notes QUALIFY rank <= 5
"""

DIVERSE_HIGHLIGHTS = f"""
WITH {NOTES_CTE}, marked AS (
    SELECT *, row_number() OVER (PARTITION BY site_id, category ORDER BY {_PRIORITY_ORDER}) = 1 AS is_leader
    FROM (SELECT DISTINCT * FROM notes)
)
SELECT site_id,
    (row_number() OVER (PARTITION BY site_id ORDER BY is_leader DESC, {_PRIORITY_ORDER}))::INTEGER AS rank,
    note_id, category, priority, is_leader
FROM marked QUALIFY rank <= 5
"""

BACKFILL_SELECTION = f"""
WITH {NOTES_CTE}, marked AS (SELECT DISTINCT *, if(editor_pick, 'chosen', 'backfill') AS origin FROM notes)
SELECT site_id,
    (row_number() OVER (PARTITION BY site_id ORDER BY origin DESC, {_PRIORITY_ORDER}))::INTEGER AS rank,
    note_id, origin, category, priority
FROM marked QUALIFY rank <= 5 OR origin = 'chosen'
"""

STAGE_HIGHLIGHTS = r"""
WITH staged AS (
    SELECT DISTINCT *, CASE
        WHEN lower(title) LIKE '%deprecat%' THEN 'Deprecation'
        WHEN regexp_matches(lower(title), 'generally available|\(ga\)') THEN 'GA'
        WHEN lower(title) LIKE '%beta%' THEN 'Beta' END AS stage
    FROM release_notes
)
SELECT site_id, stage, count(*) OVER (PARTITION BY site_id, stage) AS stage_count,
    (row_number() OVER (PARTITION BY site_id, stage ORDER BY month_start DESC, note_id))::INTEGER AS item_rank,
    note_id, title, url
FROM staged WHERE stage IS NOT NULL QUALIFY item_rank <= 5
"""

CATEGORY_SHARE = f"""
WITH {NOTES_CTE}, {CATEGORY_SIZES_CTE}
SELECT *, round_even(100 * n / sum(n) OVER (PARTITION BY site_id), 0)::INTEGER AS share_pct,
    category || ' (' || n || ')' AS label
FROM sizes
"""

MONTHLY_COUNTS = """
WITH wanted AS (
    SELECT site_id, unnest(generate_series(DATE '2022-12-01', DATE '2024-11-01', INTERVAL 1 MONTH))::DATE AS m
    FROM release_sites
)
SELECT w.site_id, m AS month_start, strftime(m, '%B %Y') AS month_label, strftime(m, '%b %y') AS short_label,
    count(note_id) AS n
FROM wanted w LEFT JOIN release_notes r ON r.site_id = w.site_id AND date_trunc('month', r.month_start) = m
GROUP BY w.site_id, m
"""

TRAILING_WINDOW_COUNTS = f"""
WITH {NOTES_CTE}, days AS (
    SELECT unnest(generate_series(min(month_start), last_day(max(month_start)), INTERVAL 1 DAY))::DATE AS as_of
    FROM notes
), steps AS (
    SELECT as_of, unnest([0, 1, 2]) AS back FROM days
), listed AS (
    SELECT as_of, 'month' AS step, date_trunc('month', as_of - to_months(back)) AS m FROM steps
    UNION ALL SELECT as_of, '30d', date_trunc('month', as_of - 30 * back) FROM steps
)
SELECT as_of, step, category, count(*) AS n
FROM listed JOIN notes ON date_trunc('month', month_start) = m GROUP BY ALL
"""

FEATURE_STAGE_LIFECYCLE = r"""
WITH staged AS (
    SELECT *, trim(regexp_replace(lower(title), ' +', ' ', 'g'), ' ') AS t, CASE
        WHEN t LIKE '%deprecat%' THEN 'deprecated' WHEN regexp_matches(t, 'generally available|\(ga\)') THEN 'ga'
        WHEN t LIKE '%public preview%' THEN 'preview' WHEN t LIKE '%beta%' THEN 'beta' END AS stage
    FROM release_notes
)
SELECT site_id, regexp_replace(t, '(?s)( is | \().*', '') AS feature, count(DISTINCT note_id) AS notes,
    min(month_start) FILTER (stage = 'beta') AS beta_month,
    min(month_start) FILTER (stage = 'preview') AS preview_month,
    min(month_start) FILTER (stage = 'ga') AS ga_month,
    min(month_start) FILTER (stage = 'deprecated') AS deprecated_month,
    date_diff('month', least(beta_month, preview_month), ga_month)::INTEGER AS months_to_ga
FROM staged WHERE stage IS NOT NULL GROUP BY 1, 2
"""

KEYWORD_RULE_AUDIT = f"""
WITH hit AS (
    SELECT rule_id, note_id, {_KEYWORD_WORD_MATCH} AS as_word,
        first(rule_id) OVER w AS winner, first(category) OVER w AS won_by
    FROM (SELECT DISTINCT note_id, title FROM release_notes) JOIN category_rules ON {_KEYWORD_MATCH}
    WINDOW w AS (PARTITION BY note_id ORDER BY rule_id)
)
SELECT rule_id, category, keyword, count(note_id) AS hits, count(*) FILTER (winner = rule_id) AS wins,
    count(*) FILTER (won_by <> category) AS overruled,
    count(*) FILTER (winner = rule_id AND NOT as_word) AS inside_word_wins
FROM category_rules LEFT JOIN hit USING (rule_id) GROUP BY 1, 2, 3
"""

_KEYWORD_SELECTION_CTES = "".join(f""", choice_{n} AS MATERIALIZED (
        SELECT word, count(*) AS notes_covered FROM (SELECT unnest(words) AS word FROM left_{n - 1})
        GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1
    ), left_{n} AS MATERIALIZED (
        FROM left_{n - 1} WHERE NOT list_contains(words, (SELECT word FROM choice_{n}))
    )""" for n in range(1, 11))

SUGGEST_KEYWORDS = f"""
WITH left_0 AS MATERIALIZED (
    SELECT [w FOR w IN list_distinct(regexp_extract_all(lower(title), '[a-z]{{5,}}'))
        IF w NOT IN ('generally', 'available', 'public', 'preview', 'deprecated', 'deprecation')] AS words
    FROM (SELECT DISTINCT note_id, title FROM release_notes WHERE title IS NOT NULL)
    ANTI JOIN category_rules ON {_KEYWORD_MATCH}
){_KEYWORD_SELECTION_CTES}
""" + " UNION ALL ".join(
    f"SELECT {n} AS round_no, *, (SELECT count(*) FROM left_{n}) AS notes_left FROM choice_{n}"
    for n in range(1, 11)
)
