-- All sightings of a reported period in three tables; the newest gives its date.
WITH pages AS (
    SELECT quote, fetched_at,
           regexp_extract(html, '(?s)\{\s*"earnings_announcements_earnings_table"\s*:\s*(\[\s*\[.+?\]\s*\])', 1) AS t
    FROM release_pages WHERE http_status = 200
),
cells AS (
    SELECT quote, fetched_at, unnest(from_json(t, '[["VARCHAR"]]')) AS c
    FROM pages WHERE t <> '' AND coalesce(json_valid(t), false) AND json_structure(t) = '[["VARCHAR"]]'
),
texts AS (
    SELECT quote, c[1] AS d, c[2] AS m, fetched_at AS seen, 1 AS source FROM cells WHERE len(c) >= 2
    UNION ALL
    SELECT quote, trim(release_text, ' ' || chr(9)), trim(period_text, ' ' || chr(9)), scraped_at, 2 FROM release_rows
    UNION ALL
    SELECT quote, strftime(release_date, '%m/%d/%Y'), period, scraped_at, 3 FROM earnings_releases
),
sightings AS (
    SELECT upper(trim(quote, ' ' || chr(9))) AS quote, seen, source,
           CASE WHEN regexp_matches(d, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(d, '%m/%d/%Y') AS DATE) END AS date,
           CASE WHEN regexp_matches(m, '^[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime('1/' || m, '%d/%m/%Y') AS DATE) END AS period
    FROM texts
)
SELECT quote, period, CAST(quarter(period) AS INTEGER) AS qtr, arg_max(date, (seen, date)) AS releaseDate, arg_min(date, (seen, date)) AS firstDate,
       CAST(count(DISTINCT date) AS INTEGER) AS dates, CAST(count(DISTINCT source) AS INTEGER) AS sources, max(seen) AS lastSeen
FROM sightings WHERE date IS NOT NULL AND period IS NOT NULL
GROUP BY quote, period
