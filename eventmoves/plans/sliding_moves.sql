-- First-to-last move of every run of 5 consecutive rows per symbol; a
-- symbol with fewer rows gives one run over its whole series.
WITH p AS (
    SELECT quote, date, close FROM (
        SELECT upper(trim(quote, ' ' || chr(9))) AS quote, trade_date AS date, close,
               row_number() OVER (PARTITION BY upper(trim(quote, ' ' || chr(9))), trade_date
                                  ORDER BY fetched_at DESC, fetch_id DESC, close DESC) AS rn
        FROM daily_prices WHERE close IS NOT NULL AND NOT isnan(close)) t
    WHERE rn = 1
),
w AS (SELECT *, row_number() OVER (PARTITION BY quote ORDER BY date) AS i, count(*) OVER (PARTITION BY quote) AS n FROM p)
SELECT s.quote, s.date AS start, e.date AS "end", s.close - e.close AS amount
FROM w s JOIN w e ON e.quote = s.quote
 AND ((s.n >= 5 AND e.i = s.i + 4) OR (s.n < 5 AND s.i = 1 AND e.i = s.n))
