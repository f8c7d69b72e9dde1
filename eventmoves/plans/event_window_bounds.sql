-- Releases of record with their 28-day window bounds.
WITH p AS (
    SELECT quote, date, close, adjClose FROM (
        SELECT upper(trim(quote, ' ' || chr(9))) AS quote, trade_date AS date, close, adj_close AS adjClose,
               row_number() OVER (PARTITION BY upper(trim(quote, ' ' || chr(9))), trade_date
                                  ORDER BY fetched_at DESC, fetch_id DESC, close DESC) AS rn
        FROM daily_prices WHERE close IS NOT NULL AND NOT isnan(close)) t
    WHERE rn = 1
),
r AS (
    SELECT DISTINCT upper(trim(quote, ' ' || chr(9))) AS quote, release_date AS releaseDate, CAST(qtr AS INTEGER) AS qtr
    FROM earnings_releases WHERE release_date IS NOT NULL AND qtr IS NOT NULL
)
SELECT quote, releaseDate, qtr, releaseDate - 28 AS beforeStart, releaseDate - 1 AS beforeEnd,
       releaseDate + 1 AS afterStart, releaseDate + 28 AS afterEnd
FROM r
