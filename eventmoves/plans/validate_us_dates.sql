-- Shape check of release text: one or two digits, '/' or '-', one or two
-- digits, '/' or '-', four digits, nothing around them.
SELECT rowId, releaseText, ok AS accepted,
       CASE WHEN ok THEN regexp_extract(releaseText, '^([0-9]{1,2})[/-]([0-9]{1,2})[/-]([0-9]{4})$', 1) END AS month,
       CASE WHEN ok THEN regexp_extract(releaseText, '^([0-9]{1,2})[/-]([0-9]{1,2})[/-]([0-9]{4})$', 2) END AS day,
       CASE WHEN ok THEN regexp_extract(releaseText, '^([0-9]{1,2})[/-]([0-9]{1,2})[/-]([0-9]{4})$', 3) END AS year
FROM (
    SELECT DISTINCT row_id AS rowId, release_text AS releaseText,
           coalesce(regexp_matches(release_text, '^([0-9]{1,2})[/-]([0-9]{1,2})[/-]([0-9]{4})$'), false) AS ok
    FROM release_rows
) t
