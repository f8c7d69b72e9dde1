-- Exported release rows that cannot be typed, with the first failing check.
WITH t AS (
    SELECT DISTINCT row_id, quote, release_text, period_text,
           trim(release_text, ' ' || chr(9)) AS rt, trim(period_text, ' ' || chr(9)) AS pt
    FROM release_rows
),
typed AS (
    SELECT *,
           CASE WHEN regexp_matches(rt, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN try_strptime(rt, '%m/%d/%Y') END AS d,
           CASE WHEN regexp_matches(pt, '^[0-9]{1,2}/[0-9]{4}$')
                THEN TRY_CAST(regexp_extract(pt, '^([0-9]{1,2})/', 1) AS INTEGER) END AS m
    FROM t
)
SELECT row_id AS rowId, quote, release_text AS releaseText, period_text AS periodText,
       CASE WHEN d IS NULL THEN 'date' ELSE 'period' END AS reason
FROM typed
WHERE d IS NULL OR m IS NULL OR m NOT BETWEEN 1 AND 12
