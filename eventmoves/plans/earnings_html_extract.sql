-- Distinct typed releases from the readable rows of readable calendar pages.
WITH pages AS (
    SELECT quote,
           regexp_extract(html, '(?s)\{\s*"earnings_announcements_earnings_table"\s*:\s*(\[\s*\[.+?\]\s*\])', 1) AS t
    FROM release_pages WHERE http_status = 200
),
good AS (
    SELECT quote, from_json(t, '[["VARCHAR"]]') AS rows_list
    FROM pages WHERE t <> '' AND coalesce(json_valid(t), false) AND json_structure(t) = '[["VARCHAR"]]'
),
cells AS (SELECT quote, unnest(rows_list) AS c FROM good),
typed AS (
    SELECT quote,
           CASE WHEN regexp_matches(c[1], '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN try_strptime(c[1], '%m/%d/%Y') END AS d,
           CASE WHEN regexp_matches(c[2], '^[0-9]{1,2}/[0-9]{4}$')
                THEN TRY_CAST(regexp_extract(c[2], '^([0-9]{1,2})/', 1) AS INTEGER) END AS m
    FROM cells WHERE len(c) >= 2
)
SELECT DISTINCT upper(trim(quote, ' ' || chr(9))) AS quote, CAST(d AS DATE) AS releaseDate,
       CAST((m - 1) // 3 + 1 AS INTEGER) AS qtr
FROM typed WHERE d IS NOT NULL AND m BETWEEN 1 AND 12
