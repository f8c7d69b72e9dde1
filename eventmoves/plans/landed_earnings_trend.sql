-- The flagship report at as_of 2026-03-10 computed from the landed price
-- files and saved calendar pages instead of the typed tables.
WITH split AS (
    SELECT fetch_id, quote, fetched_at, regexp_split_to_array(body, chr(13) || '?' || chr(10)) AS parts
    FROM price_files WHERE http_status = 200 AND body IS NOT NULL AND body <> ''
),
lines AS (
    SELECT fetch_id, quote, fetched_at, string_split(parts[i], ',') AS f
    FROM (SELECT *, unnest(range(1, len(parts) + 1)) AS i FROM split) t
),
ok AS (
    SELECT upper(trim(quote, ' ' || chr(9))) AS quote, CAST(strptime(f[1], '%Y-%m-%d') AS DATE) AS date,
           CAST(f[5] AS DOUBLE) AS close, CAST(f[7] AS DOUBLE) AS adjClose, fetched_at, fetch_id
    FROM lines
    WHERE len(f) = 7
      AND regexp_matches(f[1], '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND try_strptime(f[1], '%Y-%m-%d') IS NOT NULL
      AND regexp_matches(f[5], '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(f[5] AS DOUBLE))
      AND regexp_matches(f[7], '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(f[7] AS DOUBLE))
),
fp AS (
SELECT quote, date, close, adjClose FROM (
    SELECT *, row_number() OVER (PARTITION BY quote, date ORDER BY fetched_at DESC, fetch_id DESC, close DESC) AS rn
    FROM ok) t
WHERE rn = 1
),
hpages AS (
    SELECT quote,
           regexp_extract(html, '(?s)\{\s*"earnings_announcements_earnings_table"\s*:\s*(\[\s*\[.+?\]\s*\])', 1) AS t
    FROM release_pages WHERE http_status = 200
),
good AS (
    SELECT quote, from_json(t, '[["VARCHAR"]]') AS rows_list
    FROM hpages WHERE t <> '' AND coalesce(json_valid(t), false) AND json_structure(t) = '[["VARCHAR"]]'
),
cells AS (SELECT quote, unnest(rows_list) AS c FROM good),
typed AS (
    SELECT quote,
           CASE WHEN regexp_matches(c[1], '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN try_strptime(c[1], '%m/%d/%Y') END AS d,
           CASE WHEN regexp_matches(c[2], '^[0-9]{1,2}/[0-9]{4}$')
                THEN TRY_CAST(regexp_extract(c[2], '^([0-9]{1,2})/', 1) AS INTEGER) END AS m
    FROM cells WHERE len(c) >= 2
),
rr AS (
SELECT DISTINCT upper(trim(quote, ' ' || chr(9))) AS quote, CAST(d AS DATE) AS releaseDate,
       CAST((m - 1) // 3 + 1 AS INTEGER) AS qtr
FROM typed WHERE d IS NOT NULL AND m BETWEEN 1 AND 12
),
p AS (SELECT * FROM fp WHERE date BETWEEN DATE '2022-03-10' AND DATE '2026-03-10'),
r AS (SELECT quote, releaseDate AS relDate, qtr FROM rr WHERE releaseDate BETWEEN DATE '2022-01-01' AND DATE '2025-12-31'),
w AS (
    SELECT r.quote, r.relDate, r.qtr, CASE WHEN p.date < r.relDate THEN 'b' ELSE 'a' END AS side, p.date, p.close
    FROM r JOIN p ON p.quote = r.quote AND p.date BETWEEN r.relDate - 28 AND r.relDate + 28 AND p.date <> r.relDate
),
ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY quote, relDate, qtr, side ORDER BY close ASC, date ASC) AS rl,
           row_number() OVER (PARTITION BY quote, relDate, qtr, side ORDER BY close DESC, date ASC) AS rh
    FROM w
),
m AS (
    SELECT quote, relDate, qtr, side,
           max(CASE WHEN rl = 1 THEN date END) AS ld, max(CASE WHEN rl = 1 THEN close END) AS lc,
           max(CASE WHEN rh = 1 THEN date END) AS hd, max(CASE WHEN rh = 1 THEN close END) AS hc
    FROM ranked GROUP BY quote, relDate, qtr, side
)
SELECT r.quote, r.qtr, r.relDate,
       coalesce(least(b.ld, b.hd), DATE '1970-01-01') AS bMoveStart,
       coalesce(greatest(b.ld, b.hd), DATE '1970-01-02') AS bMoveEnd,
       coalesce(b.hc - b.lc, 0.0) AS bMove,
       coalesce(least(a.ld, a.hd), DATE '1970-01-01') AS aMoveStart,
       coalesce(greatest(a.ld, a.hd), DATE '1970-01-02') AS aMoveEnd,
       coalesce(a.hc - a.lc, 0.0) AS aMove
FROM r
LEFT JOIN m b ON b.quote = r.quote AND b.relDate = r.relDate AND b.qtr = r.qtr AND b.side = 'b'
LEFT JOIN m a ON a.quote = r.quote AND a.relDate = r.relDate AND a.qtr = r.qtr AND a.side = 'a'
