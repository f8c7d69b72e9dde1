-- Distinct typed releases per normalized symbol, date and quarter.
SELECT DISTINCT upper(trim(quote, ' ' || chr(9))) AS quote, release_date AS releaseDate, CAST(qtr AS INTEGER) AS qtr
FROM earnings_releases
WHERE release_date IS NOT NULL AND qtr IS NOT NULL
