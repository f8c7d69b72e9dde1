-- Typed prices from the accepted lines of landed price files; the newest
-- download wins per symbol and day, then the larger fetch id, then the larger close.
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
)
SELECT quote, date, close, adjClose FROM (
    SELECT *, row_number() OVER (PARTITION BY quote, date ORDER BY fetched_at DESC, fetch_id DESC, close DESC) AS rn
    FROM ok) t
WHERE rn = 1
