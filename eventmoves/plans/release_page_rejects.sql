-- Rejected calendar pages (row 0) and rejected table rows of readable pages.
WITH pages AS (
    SELECT page_id, quote, http_status,
           regexp_extract(html, '(?s)\{\s*"earnings_announcements_earnings_table"\s*:\s*(\[\s*\[.+?\]\s*\])', 1) AS t
    FROM release_pages
),
classified AS (
    SELECT *,
           CASE
               WHEN http_status <> 200 THEN 'status'
               WHEN t = '' THEN 'no_table'
               WHEN NOT coalesce(json_valid(t), false) OR json_structure(t) <> '[["VARCHAR"]]' THEN 'bad_json'
           END AS reason
    FROM pages
),
rows AS (
    SELECT page_id, quote, rows_list, unnest(range(1, len(rows_list) + 1)) AS i
    FROM (SELECT page_id, quote, from_json(t, '[["VARCHAR"]]') AS rows_list FROM classified WHERE reason IS NULL) x
),
checked AS (
    SELECT page_id, quote, i, rows_list[i] AS cells,
           CASE
               WHEN len(rows_list[i]) < 2 THEN 'short_row'
               WHEN NOT coalesce(regexp_matches(rows_list[i][1], '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$'), false)
                    OR try_strptime(rows_list[i][1], '%m/%d/%Y') IS NULL THEN 'bad_date'
               WHEN NOT coalesce(regexp_matches(rows_list[i][2], '^[0-9]{1,2}/[0-9]{4}$'), false)
                    OR TRY_CAST(regexp_extract(rows_list[i][2], '^([0-9]{1,2})/', 1) AS INTEGER) NOT BETWEEN 1 AND 12
                    THEN 'bad_period'
           END AS reason
    FROM rows
)
SELECT page_id AS pageId, quote, 0 AS rowNo, reason FROM classified WHERE reason IS NOT NULL
UNION ALL
SELECT page_id, quote, CAST(i AS INTEGER), reason FROM checked WHERE reason IS NOT NULL
