"""Reference SQL (DuckDB dialect) for the jobs about boards over time; the tests compare it with the Spark jobs."""

from boardlens.plans.feed_sql import RECORDS_CTE_SQL
from boardlens.plans.listing_sql import LISTING_CTE_SQL

BOARD_DIRECTORY_HISTORY_SQL = "WITH " + RECORDS_CTE_SQL + """,
named AS (
  SELECT *, row(city, state, "end", start, name, software, sysop) AS fields FROM records WHERE is_object AND phone <> ''),
marked AS (
  SELECT *, CAST(lag(fields) OVER w IS DISTINCT FROM fields OR lag(line_id) OVER w IS NULL AS INTEGER) AS new
  FROM named WINDOW w AS (PARTITION BY phone ORDER BY written_at, line_id)),
numbered AS (SELECT *, sum(new) OVER (PARTITION BY phone ORDER BY written_at, line_id) AS version FROM marked),
versions AS (
  SELECT phone, CAST(version AS INTEGER) AS version, min(written_at) AS valid_from, count(*) AS records, any_value(fields) AS f
  FROM numbered GROUP BY phone, version)
SELECT phone, version, valid_from, lead(valid_from) OVER (PARTITION BY phone ORDER BY version) AS valid_to, records,
       f[1] AS city, f[2] AS state, f[3] AS "end", f[4] AS start, f[5] AS name, f[6] AS software, f[7] AS sysop
FROM versions
"""

BOARD_PRESENCE_PERIODS_SQL = """
WITH issues AS (SELECT issued_at, dense_rank() OVER (ORDER BY issued_at) AS n FROM (SELECT DISTINCT issued_at FROM monthly_lists)),
listed AS (SELECT DISTINCT phone, issued_at, n FROM monthly_lists JOIN issues USING (issued_at) WHERE phone <> ''),
islands AS (SELECT *, n - row_number() OVER (PARTITION BY phone ORDER BY n) AS island FROM listed)
SELECT phone, CAST(row_number() OVER (PARTITION BY phone ORDER BY min(n)) AS INTEGER) AS period,
       min(issued_at) AS first_issue, max(issued_at) AS last_issue, count(*) AS issues,
       max(n) = (SELECT max(n) FROM issues) AS open
FROM islands GROUP BY phone, island
"""

STARTS_WITH_SUBTOTALS_SQL = "WITH " + RECORDS_CTE_SQL + r""",
started AS (
  SELECT start, state_code, lower(regexp_replace(software, '^\s+|\s+$', '', 'g')) AS software_key FROM enriched WHERE start IS NOT NULL)
SELECT 'all' AS level, NULL AS start, NULL AS state_code, NULL AS software_key, count(*) AS boards FROM started
UNION ALL SELECT 'year', start, NULL, NULL, count(*) FROM started GROUP BY start
UNION ALL SELECT 'year_region', start, state_code, NULL, count(*) FROM started GROUP BY start, state_code
UNION ALL SELECT 'year_software', start, NULL, software_key, count(*) FROM started GROUP BY start, software_key
UNION ALL SELECT 'year_region_software', start, state_code, software_key, count(*) FROM started GROUP BY ALL
"""

#: The exact numbers that the estimates are measured against.
DISTINCT_PHONES_PER_SPAN_SQL = "WITH " + RECORDS_CTE_SQL + """,
daily AS (
  SELECT DISTINCT CAST(r.written_at AS DATE) AS day, e.state_code, e.phone FROM enriched e JOIN record_feed r USING (line_id)),
days AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS last_day FROM daily)
SELECT last_day, state_code, count(DISTINCT phone) AS phones
FROM days JOIN daily ON day BETWEEN last_day - 29 AND last_day GROUP BY last_day, state_code
"""

DIRECTORY_STARTS_SQL = "WITH " + RECORDS_CTE_SQL + """,
newest AS (SELECT phone, arg_max(row(start), row(written_at, line_id))[1] AS start FROM records WHERE phone <> '' GROUP BY phone)
SELECT start, state_code, count(*) AS boards FROM newest JOIN area_codes ON area_code = substring(phone, 1, 3)
WHERE start IS NOT NULL GROUP BY start, state_code
"""

BUILD_BOARD_CATALOGUE_SQL = "WITH " + RECORDS_CTE_SQL + "," + LISTING_CTE_SQL + """,
dated AS (
  SELECT phone, name, city, state, start, "end", software, sysop, fetched_at AS dated, 0 AS from_feed, NULL AS line_id, doc_id, block
  FROM listing_records JOIN (SELECT doc_id, max(fetched_at) AS fetched_at FROM listing_lines GROUP BY doc_id) USING (doc_id)
  UNION ALL
  SELECT phone, name, city, state, start, "end", software, sysop, written_at, 1, line_id, NULL, NULL FROM records),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY phone ORDER BY dated DESC, from_feed DESC, line_id DESC, doc_id DESC, block DESC) AS n
  FROM dated WHERE phone <> ''),
best AS (
  SELECT phone, arg_min(row(name), n) FILTER (WHERE name <> '') AS a,
         arg_min(row(city, state), n) FILTER (WHERE city <> '' OR state <> '') AS b,
         arg_min(row(start, "end"), n) FILTER (WHERE start <> '' OR "end" <> '') AS c,
         arg_min(row(software), n) FILTER (WHERE software <> '') AS d, arg_min(row(sysop), n) FILTER (WHERE sysop <> '') AS e,
         count(*) AS records, max(dated) AS updated_at
  FROM ranked GROUP BY phone)
SELECT phone, a[1] AS name, b[1] AS city, b[2] AS state, c[1] AS start, c[2] AS "end", d[1] AS software, e[1] AS sysop, records, updated_at
FROM best
"""
