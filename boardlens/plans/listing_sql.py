"""Reference SQL (DuckDB dialect) for the listing and index-page jobs.

The block parser is restated with plain SQL: a running count of separators for
the block number and ``arg_max`` for the last value of each field. The tests
run these constants in DuckDB over ``listing_lines``, ``index_pages``,
``record_feed`` and ``area_codes`` and compare them with the Spark jobs.
"""

from boardlens.plans.feed_sql import RECORDS_CTE_SQL

_TRIM = r"regexp_replace({x}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"

_PATTERNS = {
    "phone_name": r".(\d{3}-\d{3}-\d{4}).*\| (.*)",
    "place_range": r".*\| (.*), ([A-Z]{2}) .*\((\d{4})-(\d{4})\)",
    "place_year": r".*\| (.*), ([A-Z]{2}) .*\((\d{4})\)",
    "year": r".*\((\d{4})\)",
    "year_range": r".*\((\d{4})-(\d{4})\)",
    "software": r".*SOFTWARE \| (.*)",
    "sysop": r".*SYSOP \| (.*)",
}


def _m(rule: str) -> str:
    return f"regexp_full_match(line, '{_PATTERNS[rule]}')"


def _g(rule: str, i: int) -> str:
    return _TRIM.format(x=f"regexp_extract(line, '^(?:{_PATTERNS[rule]})$', {i})")


# Distinct lines with one trailing CR dropped, rule flags, per-line fields and blocks.
LISTING_CTE_SQL = f"""
lines AS (
  SELECT DISTINCT doc_id, line_no,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS line
  FROM listing_lines
),
flags AS (
  SELECT doc_id, line_no, line,
         line = repeat('-', 14) || '+' || repeat('-', 59) AS is_separator,
         {_m("phone_name")} AS m_phone_name, {_m("place_range")} AS m_place_range,
         {_m("place_year")} AS m_place_year, {_m("year")} AS m_year, {_m("year_range")} AS m_year_range,
         {_m("software")} AS m_software, {_m("sysop")} AS m_sysop
  FROM lines
),
fields AS (
  SELECT doc_id, line_no, line, is_separator,
         m_phone_name, m_place_range, m_place_year, m_year, m_year_range, m_software, m_sysop,
         CASE WHEN m_phone_name THEN {_g("phone_name", 1)} END AS phone,
         CASE WHEN m_phone_name THEN {_g("phone_name", 2)} END AS name,
         CASE WHEN m_place_year THEN {_g("place_year", 1)} WHEN m_place_range THEN {_g("place_range", 1)} END AS city,
         CASE WHEN m_place_year THEN {_g("place_year", 2)} WHEN m_place_range THEN {_g("place_range", 2)} END AS state,
         CASE WHEN m_year_range THEN {_g("year_range", 1)} WHEN m_year THEN {_g("year", 1)}
              WHEN m_place_year THEN {_g("place_year", 3)} WHEN m_place_range THEN {_g("place_range", 3)} END AS start,
         CASE WHEN m_year_range THEN {_g("year_range", 2)} WHEN m_place_range THEN {_g("place_range", 4)} END AS "end",
         CASE WHEN m_software THEN {_g("software", 1)} END AS software,
         CASE WHEN m_sysop THEN {_g("sysop", 1)} END AS sysop
  FROM flags
),
blocked AS (
  SELECT *, CAST(coalesce(sum(CAST(is_separator AS INTEGER)) OVER (
              PARTITION BY doc_id ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS block
  FROM fields
),
blocks AS (
  SELECT doc_id, block,
         arg_max(phone, line_no) FILTER (WHERE phone IS NOT NULL) AS phone,
         arg_max(name, line_no) FILTER (WHERE name IS NOT NULL) AS name,
         arg_max(city, line_no) FILTER (WHERE city IS NOT NULL) AS city,
         arg_max(state, line_no) FILTER (WHERE state IS NOT NULL) AS state,
         arg_max(start, line_no) FILTER (WHERE start IS NOT NULL) AS start,
         arg_max("end", line_no) FILTER (WHERE "end" IS NOT NULL) AS "end",
         arg_max(software, line_no) FILTER (WHERE software IS NOT NULL) AS software,
         arg_max(sysop, line_no) FILTER (WHERE sysop IS NOT NULL) AS sysop,
         bool_or(is_separator) AS closed
  FROM blocked GROUP BY doc_id, block
),
listing_records AS (
  SELECT doc_id, block, phone, name, city, state, start, "end", software, sysop
  FROM blocks WHERE closed AND phone IS NOT NULL AND phone <> ''
)
"""


def _with(body: str) -> str:
    return "WITH " + LISTING_CTE_SQL + body


EXTRACT_FIELDS_SQL = _with(
    """SELECT doc_id, line_no, phone, name, city, state, start, "end", software, sysop FROM fields"""
)

EXTRACT_PHONE_NAME_SQL = _with("""SELECT doc_id, line_no, phone, name FROM fields WHERE m_phone_name""")

EXTRACT_LOCATION_SQL = _with(
    f"""SELECT doc_id, line_no,
              CASE WHEN m_place_range THEN {_g("place_range", 1)} ELSE {_g("place_year", 1)} END AS city,
              CASE WHEN m_place_range THEN {_g("place_range", 2)} ELSE {_g("place_year", 2)} END AS state,
              CASE WHEN m_place_range THEN {_g("place_range", 3)} ELSE {_g("place_year", 3)} END AS start,
              CASE WHEN m_place_range THEN {_g("place_range", 4)} END AS "end"
       FROM fields WHERE m_place_range OR m_place_year"""
)

EXTRACT_YEARS_SQL = _with(
    f"""SELECT doc_id, line_no,
              CASE WHEN m_year_range THEN {_g("year_range", 1)} ELSE {_g("year", 1)} END AS start,
              CASE WHEN m_year_range THEN {_g("year_range", 2)} END AS "end"
       FROM fields WHERE m_year OR m_year_range"""
)

EXTRACT_LABELLED_SQL = _with(
    """SELECT doc_id, line_no, software, sysop FROM fields WHERE m_software OR m_sysop"""
)

SEGMENT_BLOCKS_SQL = _with("""SELECT doc_id, line_no, block, is_separator FROM blocked""")

ASSEMBLE_RECORDS_SQL = _with(
    """SELECT doc_id, block, phone, name, city, state, start, "end", software, sysop, closed
       FROM blocks WHERE phone IS NOT NULL AND phone <> ''"""
)

PARSE_LISTINGS_SQL = _with("""SELECT * FROM listing_records""")

DEDUPE_LISTING_LINES_SQL = """SELECT DISTINCT doc_id, line_no, line, fetched_at FROM listing_lines"""

RULE_MATCH_COUNTS_SQL = _with(
    """SELECT 'separator' AS rule, count(*) FILTER (WHERE is_separator) AS lines FROM flags
       UNION ALL SELECT 'phone_name', count(*) FILTER (WHERE m_phone_name) FROM flags
       UNION ALL SELECT 'place_range', count(*) FILTER (WHERE m_place_range) FROM flags
       UNION ALL SELECT 'place_year', count(*) FILTER (WHERE m_place_year) FROM flags
       UNION ALL SELECT 'year', count(*) FILTER (WHERE m_year) FROM flags
       UNION ALL SELECT 'year_range', count(*) FILTER (WHERE m_year_range) FROM flags
       UNION ALL SELECT 'software', count(*) FILTER (WHERE m_software) FROM flags
       UNION ALL SELECT 'sysop', count(*) FILTER (WHERE m_sysop) FROM flags"""
)

PARSE_STATS_PER_DOC_SQL = _with(
    """SELECT d.doc_id, d.lines, d.separators, coalesce(r.records, 0) AS records, d.unclosed, f.fetched_at
       FROM (SELECT doc_id, count(*) AS lines, count(*) FILTER (WHERE is_separator) AS separators,
                    NOT arg_max(is_separator, line_no) AS unclosed
             FROM flags GROUP BY doc_id) d
       LEFT JOIN (SELECT doc_id, count(*) AS records FROM listing_records GROUP BY doc_id) r USING (doc_id)
       JOIN (SELECT doc_id, max(fetched_at) AS fetched_at FROM listing_lines GROUP BY doc_id) f USING (doc_id)"""
)

BOARDS_PER_SYSOP_SQL = _with(
    """SELECT sysop, count(DISTINCT CASE WHEN phone <> '' THEN phone END) AS boards, count(*) AS records
       FROM listing_records WHERE sysop IS NOT NULL AND sysop <> '' GROUP BY sysop
       HAVING count(DISTINCT CASE WHEN phone <> '' THEN phone END) >= 2"""
)

PHONE_HISTORY_ACROSS_CRAWLS_SQL = _with(
    """SELECT r.phone, count(DISTINCT r.doc_id) AS docs, count(*) AS records,
              min(f.fetched_at) AS first_seen, max(f.fetched_at) AS last_seen, count(DISTINCT r.name) AS names
       FROM listing_records r
       JOIN (SELECT doc_id, max(fetched_at) AS fetched_at FROM listing_lines GROUP BY doc_id) f USING (doc_id)
       GROUP BY r.phone"""
)

LATEST_LISTING_PER_CODE_SQL = _with(
    """SELECT r.* FROM listing_records r
       WHERE r.doc_id IN (
         SELECT arg_max(doc_id, (fetched_at, doc_id)) FROM (
           SELECT doc_id, max(fetched_at) AS fetched_at, regexp_extract(doc_id, '([^/]*)$', 1) AS file_name
           FROM listing_lines GROUP BY doc_id) GROUP BY file_name)"""
)

LISTINGS_TO_REPORTS_SQL = _with(
    """SELECT r.start, a.state_code, count(*) AS count
       FROM listing_records r JOIN area_codes a ON substring(r.phone, 1, 3) = a.area_code
       WHERE r.start IS NOT NULL GROUP BY r.start, a.state_code"""
)

RECONCILE_LISTINGS_WITH_FEED_SQL = (
    "WITH "
    + RECORDS_CTE_SQL
    + ","
    + LISTING_CTE_SQL
    + """,
feed_phones AS (SELECT phone, name FROM records WHERE phone IS NOT NULL AND phone <> ''),
l AS (SELECT phone, count(*) AS n FROM listing_records GROUP BY phone),
f AS (SELECT phone, count(*) AS n FROM feed_phones GROUP BY phone),
s AS (SELECT DISTINCT lr.phone FROM listing_records lr JOIN feed_phones fp
        ON lr.phone = fp.phone AND lr.name = fp.name)
SELECT coalesce(l.phone, f.phone) AS phone, coalesce(l.n, 0) AS in_listings, coalesce(f.n, 0) AS in_feed,
       coalesce(l.phone, f.phone) IN (SELECT phone FROM s) AS same_name
FROM l FULL OUTER JOIN f ON l.phone = f.phone"""
)

_TOKENS = r"regexp_extract_all(html, '([0-9]{1,3})\.txt', 1)"

EXTRACT_LINK_CODES_SQL = f"""
SELECT page_id, CAST(unnest(range(1, len(t) + 1)) AS INTEGER) AS pos, unnest(t) AS code
FROM (SELECT page_id, {_TOKENS} AS t FROM index_pages WHERE html IS NOT NULL)
"""

BUILD_MANIFEST_SQL = f"""
SELECT code, 'http://listings.example/' || code || '/' || code || '.txt' AS url,
       'downloads/' || code || '.txt' AS dest
FROM (SELECT DISTINCT unnest({_TOKENS}) AS code FROM index_pages WHERE html IS NOT NULL)
"""

DISCOVER_LISTING_FILES_SQL = f"""
SELECT page_id, code, 'http://listings.example/' || code || '/' || code || '.txt' AS url,
       'downloads/' || code || '.txt' AS dest
FROM (SELECT DISTINCT page_id, unnest({_TOKENS}) AS code FROM index_pages WHERE html IS NOT NULL)
"""

PENDING_DOWNLOADS_SQL = (
    "SELECT * FROM ("
    + DISCOVER_LISTING_FILES_SQL
    + """) m
WHERE 'crawl-' || CAST(m.page_id AS VARCHAR) || '/' || m.code || '.txt' NOT IN (SELECT doc_id FROM listing_lines)"""
)

CRAWL_COVERAGE_SQL = f"""
WITH codes AS (SELECT DISTINCT page_id, unnest({_TOKENS}) AS code FROM index_pages WHERE html IS NOT NULL),
docs AS (SELECT doc_id, count(DISTINCT line_no) AS lines FROM listing_lines GROUP BY doc_id)
SELECT p.page_id,
       (SELECT count(*) FROM codes c WHERE c.page_id = p.page_id) AS codes,
       (SELECT count(*) FROM codes c WHERE c.page_id = p.page_id
          AND 'crawl-' || CAST(c.page_id AS VARCHAR) || '/' || c.code || '.txt' IN (SELECT doc_id FROM docs)) AS fetched,
       (SELECT count(*) FROM docs d WHERE starts_with(d.doc_id, 'crawl-' || CAST(p.page_id AS VARCHAR) || '/')) AS docs,
       (SELECT CAST(coalesce(sum(d.lines), 0) AS BIGINT) FROM docs d
          WHERE starts_with(d.doc_id, 'crawl-' || CAST(p.page_id AS VARCHAR) || '/')) AS lines
FROM index_pages p
"""

LISTING_CHANGES_BETWEEN_CRAWLS_SQL = _with(
    """, docs AS (
         SELECT doc_id, max(fetched_at) AS fetched_at, regexp_extract(doc_id, '([^/]*)$', 1) AS file_name
         FROM listing_lines GROUP BY doc_id),
       pairs AS (
         SELECT doc_id, lag(doc_id) OVER (PARTITION BY file_name ORDER BY fetched_at, doc_id) AS previous_doc_id
         FROM docs),
       phones AS (SELECT DISTINCT doc_id, phone FROM listing_records)
       SELECT p.doc_id, p.previous_doc_id,
              (SELECT count(*) FROM phones a WHERE a.doc_id = p.doc_id
                 AND a.phone NOT IN (SELECT phone FROM phones b WHERE b.doc_id = p.previous_doc_id)) AS added,
              (SELECT count(*) FROM phones b WHERE b.doc_id = p.previous_doc_id
                 AND b.phone NOT IN (SELECT phone FROM phones a WHERE a.doc_id = p.doc_id)) AS removed,
              (SELECT count(*) FROM phones a WHERE a.doc_id = p.doc_id
                 AND a.phone IN (SELECT phone FROM phones b WHERE b.doc_id = p.previous_doc_id)) AS kept
       FROM pairs p WHERE p.previous_doc_id IS NOT NULL"""
)

SINK_RECORDS_JSONL_SQL = _with(
    """SELECT doc_id, block,
              CAST(json_object('city', city, 'end', "end", 'name', name, 'phone', phone, 'software', software,
                               'start', start, 'state', state, 'sysop', sysop) AS VARCHAR) AS json
       FROM listing_records"""
)

TRACE_RECORDS_TO_LISTINGS_SQL = (
    "WITH "
    + RECORDS_CTE_SQL
    + ","
    + LISTING_CTE_SQL
    + """,
dated AS (
  SELECT r.phone, r.doc_id, r.block, f.fetched_at FROM listing_records r
  JOIN (SELECT doc_id, max(fetched_at) AS fetched_at FROM listing_lines GROUP BY doc_id) f USING (doc_id))
SELECT line_id, doc_id, block FROM (
  SELECT r.line_id, d.doc_id, d.block,
         row_number() OVER (PARTITION BY r.line_id ORDER BY d.fetched_at DESC NULLS LAST, d.doc_id DESC, d.block DESC) AS n
  FROM records r LEFT JOIN dated d ON r.phone = d.phone AND d.fetched_at <= r.written_at
  WHERE r.phone <> '')
WHERE n = 1"""
)

#: The same, with files downloaded at most 90 days before the record was written.
TRACE_RECENT_LISTINGS_SQL = TRACE_RECORDS_TO_LISTINGS_SQL.replace(
    "d.fetched_at <= r.written_at", "d.fetched_at BETWEEN r.written_at - INTERVAL 90 DAY AND r.written_at"
)

FINISHED_DOWNLOADS_SQL = _with("""
SELECT doc_id, expected, coalesce(arrived, 0) AS arrived, whole AND coalesce(arrived, 0) = expected AS loaded,
       CASE WHEN whole AND arrived = expected THEN coalesce(records, 0) ELSE 0 END AS records
FROM (SELECT doc_id, CAST(sum(lines) AS BIGINT) AS expected, bool_and(exit_code = 0) AS whole FROM downloads GROUP BY doc_id)
LEFT JOIN (SELECT doc_id, count(DISTINCT line_no) AS arrived FROM listing_lines GROUP BY doc_id) USING (doc_id)
LEFT JOIN (SELECT doc_id, count(*) AS records FROM listing_records GROUP BY doc_id) USING (doc_id)""")
