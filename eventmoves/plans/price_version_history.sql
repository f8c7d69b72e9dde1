-- The known close after every fetch of a day, looked up anew each time; equal neighbours are one version.
WITH f AS (
    SELECT DISTINCT upper(trim(quote, ' ' || chr(9))) AS quote, trade_date AS date, fetched_at, fetch_id, close
    FROM daily_prices WHERE close IS NOT NULL AND NOT isnan(close)
),
known AS (
    SELECT t.quote, t.date, t.fetched_at, arg_max(f.close, (f.fetched_at, f.fetch_id, f.close)) AS close
    FROM (SELECT DISTINCT quote, date, fetched_at FROM f) t
    JOIN f ON f.quote = t.quote AND f.date = t.date AND f.fetched_at <= t.fetched_at
    GROUP BY t.quote, t.date, t.fetched_at
),
changes AS (
    SELECT * FROM known
    QUALIFY lag(close) OVER (PARTITION BY quote, date ORDER BY fetched_at) IS DISTINCT FROM close
)
SELECT quote, date, fetched_at AS validFrom, lead(fetched_at) OVER (PARTITION BY quote, date ORDER BY fetched_at) AS validTo, close
FROM changes
