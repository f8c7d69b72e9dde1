-- Per symbol, the brute-force span move of its prices strictly inside
-- 2024-01-01 .. 2024-02-01.
WITH p AS (
    SELECT quote, date, close FROM (
        SELECT upper(trim(quote, ' ' || chr(9))) AS quote, trade_date AS date, close,
               row_number() OVER (PARTITION BY upper(trim(quote, ' ' || chr(9))), trade_date
                                  ORDER BY fetched_at DESC, fetch_id DESC, close DESC) AS rn
        FROM daily_prices WHERE close IS NOT NULL AND NOT isnan(close)) t
    WHERE rn = 1
),
w AS (
    SELECT quote, date, close, row_number() OVER (PARTITION BY quote ORDER BY date) AS i
    FROM p WHERE date > DATE '2024-01-01' AND date < DATE '2024-02-01'
),
runs AS (
    SELECT s.quote, s.date AS st, e.date AS en, e.i - s.i + 1 AS width, s.close - e.close AS amount
    FROM w s JOIN w e ON e.quote = s.quote AND e.i >= s.i + 2
),
best AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY quote ORDER BY abs(amount) DESC, width, st) AS k FROM runs) t
    WHERE k = 1
),
q AS (SELECT DISTINCT quote FROM p),
n AS (SELECT quote, count(*) AS cnt FROM w GROUP BY quote)
SELECT q.quote, CAST(coalesce(n.cnt, 0) AS INTEGER) AS rows,
       CASE WHEN n.cnt IS NULL THEN DATE '2024-01-01' ELSE b.st END AS moveStart,
       CASE WHEN n.cnt IS NULL THEN DATE '2024-02-01' ELSE b.en END AS moveEnd,
       CASE WHEN n.cnt IS NULL THEN 0.0 ELSE b.amount END AS amount
FROM q LEFT JOIN n ON n.quote = q.quote LEFT JOIN best b ON b.quote = q.quote
