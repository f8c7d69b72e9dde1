-- Typed releases from exported text rows that parse as M/d/yyyy and M/yyyy.
WITH t AS (
    SELECT DISTINCT row_id, quote, trim(release_text, ' ' || chr(9)) AS rt, trim(period_text, ' ' || chr(9)) AS pt
    FROM release_rows
),
typed AS (
    SELECT quote,
           CASE WHEN regexp_matches(rt, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN try_strptime(rt, '%m/%d/%Y') END AS d,
           CASE WHEN regexp_matches(pt, '^[0-9]{1,2}/[0-9]{4}$')
                THEN TRY_CAST(regexp_extract(pt, '^([0-9]{1,2})/', 1) AS INTEGER) END AS m
    FROM t
)
SELECT DISTINCT upper(trim(quote, ' ' || chr(9))) AS quote, CAST(d AS DATE) AS releaseDate,
       CAST((m - 1) // 3 + 1 AS INTEGER) AS qtr
FROM typed
WHERE d IS NOT NULL AND m BETWEEN 1 AND 12
