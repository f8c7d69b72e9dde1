-- Skipped price files and rejected lines, each with the first failing check.
WITH skipped AS (
    SELECT fetch_id AS fetchId, quote, 0 AS lineNo, CAST(NULL AS VARCHAR) AS line,
           CASE WHEN http_status <> 200 THEN 'status' ELSE 'empty' END AS reason
    FROM price_files
    WHERE http_status <> 200 OR body IS NULL OR body = ''
),
split AS (
    SELECT fetch_id, quote, regexp_split_to_array(body, chr(13) || '?' || chr(10)) AS parts
    FROM price_files WHERE http_status = 200 AND body IS NOT NULL AND body <> ''
),
lines AS (
    SELECT fetch_id, quote, i AS lineNo, parts[i] AS line, string_split(parts[i], ',') AS f
    FROM (SELECT *, unnest(range(1, len(parts) + 1)) AS i FROM split) t
),
checked AS (
    SELECT *,
           CASE
               WHEN len(f) <> 7 THEN 'fields'
               WHEN NOT regexp_matches(f[1], '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') OR try_strptime(f[1], '%Y-%m-%d') IS NULL THEN 'date'
               WHEN NOT regexp_matches(f[5], '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')
                    OR NOT isfinite(TRY_CAST(f[5] AS DOUBLE)) THEN 'close'
               WHEN NOT regexp_matches(f[7], '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')
                    OR NOT isfinite(TRY_CAST(f[7] AS DOUBLE)) THEN 'adj_close'
           END AS reason
    FROM lines
    WHERE line <> '' AND line <> 'Date,Open,High,Low,Close,Volume,Adj Close'
)
SELECT * FROM skipped
UNION ALL
SELECT fetch_id, quote, CAST(lineNo AS INTEGER), line, reason FROM checked WHERE reason IS NOT NULL
