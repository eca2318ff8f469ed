"""Reference SQL (DuckDB dialect) for the record-feed jobs.

Each constant states, in plain SQL over the tables ``record_feed`` and
``area_codes``, what one job returns. The tests run them in DuckDB and compare
with the Spark jobs. ``end`` is quoted with double quotes here.
"""

# Typed records and enriched rows, shared by the constants below.
RECORDS_CTE_SQL = r"""
parsed AS (
  SELECT line_id, source, written_at, body,
         CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS j
  FROM record_feed
),
records AS (
  SELECT line_id, source, written_at, body, j IS NOT NULL AS is_object,
         json_extract_string(j, '$.city') AS city,
         json_extract_string(j, '$.state') AS state,
         json_extract_string(j, '$.end') AS "end",
         json_extract_string(j, '$.start') AS start,
         json_extract_string(j, '$.name') AS name,
         json_extract_string(j, '$.phone') AS phone,
         json_extract_string(j, '$.software') AS software,
         json_extract_string(j, '$.sysop') AS sysop,
         CASE WHEN json_type(j, '$.duration') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract_string(j, '$.duration') AS INTEGER) END AS duration
  FROM parsed
),
years AS (
  SELECT *,
         CASE WHEN regexp_full_match(start, '\s*[+-]?[0-9]+\s*')
              THEN TRY_CAST(regexp_replace(start, '\s', '', 'g') AS INTEGER) END AS start_i,
         CASE WHEN regexp_full_match("end", '\s*[+-]?[0-9]+\s*')
              THEN TRY_CAST(regexp_replace("end", '\s', '', 'g') AS INTEGER) END AS end_i
  FROM records
),
derived AS (
  SELECT line_id, source, written_at, body, is_object, substring(phone, 1, 3) AS area_code,
         city, state, "end", start, name, phone, software, sysop,
         CAST(CASE WHEN end_i IS NULL THEN 1 WHEN start_i IS NULL THEN NULL
                   ELSE end_i - start_i END AS INTEGER) AS duration,
         start_i, end_i
  FROM years
),
enriched AS (
  SELECT d.line_id, d.area_code, d.city, d.state, d."end", d.start, d.name, d.phone,
         d.software, d.sysop, d.duration, a.state_code, d.start_i, d.end_i
  FROM derived d JOIN area_codes a ON d.area_code = a.area_code
)
"""


def _with(body: str) -> str:
    return "WITH " + RECORDS_CTE_SQL + body


SCAN_JSON_RECORDS_SQL = _with(
    """SELECT line_id, city, state, "end", start, name, phone, software, sysop, duration FROM records"""
)

DERIVE_FIELDS_SQL = _with("""SELECT line_id, area_code, duration FROM derived""")

JOIN_AREA_STATE_SQL = _with("""SELECT line_id, area_code, state_code FROM enriched""")

ENRICH_RECORDS_SQL = _with(
    """SELECT line_id, area_code, city, state, "end", start, name, phone, software, sysop,
              duration, state_code FROM enriched"""
)

DURATION_SQL_FUNCTION_SQL = _with("""SELECT line_id, duration FROM derived""")

FILTER_HAS_START_SQL = _with(
    """SELECT line_id, area_code, state_code, start FROM enriched WHERE start IS NOT NULL"""
)

STARTS_PER_YEAR_SQL = _with(
    """SELECT start, count(*) AS count FROM enriched WHERE start IS NOT NULL GROUP BY start"""
)

STARTS_PER_YEAR_PER_STATE_SQL = _with(
    """SELECT start, state_code, count(*) AS count FROM enriched
       WHERE start IS NOT NULL GROUP BY start, state_code"""
)

ENDS_PER_YEAR_SQL = _with(
    """SELECT "end", count(*) AS count FROM enriched WHERE "end" IS NOT NULL GROUP BY "end" """
)

DURATION_HISTOGRAM_SQL = _with("""SELECT duration, count(*) AS boards FROM enriched GROUP BY duration""")

DURATION_STATS_PER_STATE_SQL = _with(
    """SELECT state_code, count(*) AS boards, count(duration) AS with_duration,
              avg(duration) AS mean_duration, min(duration) AS min_duration,
              max(duration) AS max_duration
       FROM enriched GROUP BY state_code"""
)

STARTS_PER_YEAR_CUMULATIVE_SQL = _with(
    """SELECT start, count,
              CAST(sum(count) OVER (ORDER BY start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
                AS cumulative
       FROM (SELECT start, count(*) AS count FROM enriched WHERE start IS NOT NULL GROUP BY start)"""
)

STATE_SHARE_PER_YEAR_SQL = _with(
    """SELECT start, state_code, count, count / sum(count) OVER (PARTITION BY start) AS share
       FROM (SELECT start, state_code, count(*) AS count FROM enriched
             WHERE start IS NOT NULL GROUP BY start, state_code)"""
)

TOP_STATES_PER_YEAR_SQL = _with(
    """SELECT start, rank, state_code, count FROM (
         SELECT start, state_code, count,
                CAST(row_number() OVER (PARTITION BY start ORDER BY count DESC, state_code ASC) AS INTEGER) AS rank
         FROM (SELECT start, state_code, count(*) AS count FROM enriched
               WHERE start IS NOT NULL AND state_code IS NOT NULL GROUP BY start, state_code))
       WHERE rank <= 5"""
)

TOP_SOFTWARE_SQL = _with(
    """SELECT CAST(row_number() OVER (ORDER BY boards DESC, software_key ASC) AS INTEGER) AS rank,
              software_key, boards
       FROM (SELECT lower(regexp_replace(software, '^\\s+|\\s+$', '', 'g')) AS software_key,
                    count(*) AS boards
             FROM enriched WHERE software IS NOT NULL GROUP BY 1)
       ORDER BY boards DESC, software_key ASC LIMIT 20"""
)

ACTIVE_BOARDS_PER_YEAR_SQL = _with(
    """SELECT CAST(y AS INTEGER) AS year, count(*) AS active FROM (
         SELECT unnest(range(start_i, CASE WHEN end_i IS NULL THEN start_i ELSE end_i END + 1)) AS y
         FROM enriched WHERE start_i IS NOT NULL AND (end_i IS NULL OR start_i <= end_i))
       GROUP BY y"""
)

RECORDS_PER_AREA_CODE_SQL = _with(
    """SELECT r.area_code, r.records, r.records / sum(r.records) OVER () AS share,
              r.area_code IN (SELECT area_code FROM area_codes WHERE area_code IS NOT NULL) AS known
       FROM (SELECT area_code, count(*) AS records FROM derived WHERE phone IS NOT NULL GROUP BY area_code) r"""
)

UNMATCHED_AREA_CODES_SQL = _with(
    """SELECT area_code, count(*) AS records FROM derived
       WHERE area_code IS NULL OR area_code NOT IN (SELECT area_code FROM area_codes WHERE area_code IS NOT NULL)
       GROUP BY area_code"""
)

AREA_CODE_STATE_CONFLICTS_SQL = _with(
    """SELECT c.area_code, c.state, c.records,
              EXISTS (SELECT 1 FROM area_codes a WHERE a.area_code = c.area_code AND a.state_code = c.state) AS agrees
       FROM (SELECT area_code, state, count(*) AS records FROM derived
             WHERE state IS NOT NULL AND area_code IN (SELECT area_code FROM area_codes)
             GROUP BY area_code, state) c
       WHERE c.area_code IN (
         SELECT area_code FROM derived
         WHERE state IS NOT NULL AND area_code IN (SELECT area_code FROM area_codes)
         GROUP BY area_code HAVING count(DISTINCT state) >= 2)"""
)

REPEATED_PHONES_SQL = _with(
    """SELECT phone, count(*) AS records, count(DISTINCT body) AS bodies, count(DISTINCT name) AS names
       FROM records WHERE phone IS NOT NULL AND phone <> '' GROUP BY phone HAVING count(*) >= 2"""
)

FEED_QUALITY_PER_SOURCE_SQL = _with(
    """SELECT source, count(*) AS lines,
              count(*) FILTER (WHERE NOT is_object) AS malformed,
              count(*) FILTER (WHERE is_object AND (phone IS NULL OR phone = '')) AS missing_phone,
              count(*) FILTER (WHERE is_object AND phone <> ''
                               AND area_code NOT IN (SELECT area_code FROM area_codes WHERE area_code IS NOT NULL))
                AS unknown_code,
              min(written_at) AS first_written, max(written_at) AS last_written
       FROM derived GROUP BY source"""
)

VALIDATE_RECORDS_SQL = _with(
    """SELECT line_id, reason FROM (
         SELECT line_id,
                CASE WHEN NOT is_object THEN 'malformed'
                     WHEN phone IS NULL OR phone = '' THEN 'missing_phone'
                     WHEN area_code NOT IN (SELECT area_code FROM area_codes WHERE area_code IS NOT NULL)
                       THEN 'unknown_area_code'
                     WHEN (start IS NOT NULL AND start_i IS NULL) OR ("end" IS NOT NULL AND end_i IS NULL)
                       THEN 'bad_year'
                END AS reason
         FROM derived)
       WHERE reason IS NOT NULL"""
)

DEDUPE_RECORD_FEED_SQL = """
SELECT line_id, source, written_at, body FROM (
  SELECT *, row_number() OVER (PARTITION BY body ORDER BY line_id) AS rn FROM record_feed)
WHERE rn = 1
"""

MERGE_BOARD_DIRECTORY_SQL = _with(
    """SELECT phone, line_id, written_at, city, state, "end", start, name, software, sysop FROM (
         SELECT *, row_number() OVER (PARTITION BY phone ORDER BY written_at DESC, line_id DESC) AS rn
         FROM records WHERE is_object AND phone IS NOT NULL AND phone <> '')
       WHERE rn = 1"""
)

REPORT_PREVIEW_SQL = _with(
    """SELECT 'starts_per_year' AS report,
              CAST(row_number() OVER (ORDER BY start) AS INTEGER) AS rank,
              start, CAST(NULL AS VARCHAR) AS state_code, count
       FROM (SELECT start, count(*) AS count FROM enriched WHERE start IS NOT NULL GROUP BY start
             ORDER BY start LIMIT 50)
       UNION ALL
       SELECT 'starts_per_year_per_state', CAST(row_number() OVER (ORDER BY start, state_code NULLS FIRST) AS INTEGER),
              start, state_code, count
       FROM (SELECT start, state_code, count(*) AS count FROM enriched WHERE start IS NOT NULL
             GROUP BY start, state_code ORDER BY start, state_code NULLS FIRST LIMIT 20)"""
)

RUN_REPORTS_SQL = _with(
    """SELECT 'mod_bbs_area_code_state_duration' AS report, count(*) AS rows FROM enriched
       UNION ALL
       SELECT 'starts_per_year', count(DISTINCT start) FROM enriched WHERE start IS NOT NULL
       UNION ALL
       SELECT 'starts_per_year_per_state', count(*) FROM (
         SELECT DISTINCT start, state_code FROM enriched WHERE start IS NOT NULL)"""
)

SINK_REPORT_JSON_SQL = _with(
    """SELECT CASE WHEN start IS NULL THEN '{"count":' || CAST(count(*) AS VARCHAR) || '}'
                   ELSE '{"start":' || to_json(start) || ',"count":' || CAST(count(*) AS VARCHAR) || '}' END AS line
       FROM enriched WHERE start IS NOT NULL GROUP BY start"""
)

STATE_LABEL_AGREEMENT_SQL = _with(
    """SELECT state_code, count(*) AS boards, count(state) AS reported,
              count(*) FILTER (WHERE state = state_code) AS agreeing,
              CASE WHEN count(state) > 0
                   THEN (count(*) FILTER (WHERE state = state_code)) / count(state) END AS share
       FROM enriched GROUP BY state_code"""
)

SOFTWARE_STARTS_PER_YEAR_SQL = _with(
    """SELECT start, lower(regexp_replace(software, '^\\s+|\\s+$', '', 'g')) AS software_key, count(*) AS boards
       FROM enriched WHERE start IS NOT NULL AND software IS NOT NULL GROUP BY 1, 2"""
)

# Chart arrays: one compact JSON object per report row, in start order (then
# state_code with a missing one first); a NULL value leaves its key out.
_PER_STATE = """(SELECT start, state_code, count(*) AS count FROM enriched
                 WHERE start IS NOT NULL GROUP BY start, state_code)"""

CHART_PAYLOAD_PER_STATE_SQL = _with(
    f"""SELECT state_code,
              '[' || string_agg('{{"start":' || to_json(start) || ',"count":' || CAST(count AS VARCHAR) || '}}', ','
                                ORDER BY start) || ']' AS payload
       FROM {_PER_STATE} GROUP BY state_code"""
)

EXPORT_CHART_PAYLOAD_SQL = _with(
    f"""SELECT 'starts_per_year' AS report,
              coalesce('[' || string_agg('{{"start":' || to_json(start) || ',"count":' || CAST(count AS VARCHAR) || '}}', ','
                                         ORDER BY start) || ']', '[]') AS payload
       FROM (SELECT start, count(*) AS count FROM enriched WHERE start IS NOT NULL GROUP BY start)
       UNION ALL
       SELECT 'starts_per_year_per_state',
              coalesce('[' || string_agg('{{"start":' || to_json(start)
                                         || CASE WHEN state_code IS NULL THEN '' ELSE ',"state_code":' || to_json(state_code) END
                                         || ',"count":' || CAST(count AS VARCHAR) || '}}', ','
                                         ORDER BY start, state_code NULLS FIRST) || ']', '[]')
       FROM {_PER_STATE}"""
)

BOARDS_PER_CITY_SQL = _with(
    """SELECT state, city, count(DISTINCT phone) AS boards FROM enriched
       WHERE state IS NOT NULL AND city IS NOT NULL GROUP BY state, city"""
)

SOFTWARE_PER_STATE_SQL = _with(
    """SELECT state_code,
              CAST(row_number() OVER (PARTITION BY state_code ORDER BY boards DESC, software_key) AS INTEGER) AS rank,
              software_key, boards, boards / sum(boards) OVER (PARTITION BY state_code) AS share
       FROM (SELECT state_code, lower(regexp_replace(software, '^\\s+|\\s+$', '', 'g')) AS software_key,
                    count(*) AS boards
             FROM enriched WHERE software IS NOT NULL GROUP BY 1, 2)"""
)

CHECK_AREA_CODES_SQL = _with(
    """SELECT a.area_code, count(*) AS lookup_rows, count(DISTINCT a.state_code) AS labels,
              (SELECT count(*) FROM derived d WHERE d.area_code = a.area_code) AS records
       FROM area_codes a GROUP BY a.area_code
       HAVING count(*) > 1 OR count(a.state_code) < count(*) OR NOT regexp_full_match(a.area_code, '[0-9]{3}')"""
)
