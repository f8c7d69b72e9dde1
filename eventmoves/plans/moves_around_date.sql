-- Brute-force span moves in the 27 days before and after each distinct target.
WITH p AS (
    SELECT quote, date, close FROM (
        SELECT upper(trim(quote, ' ' || chr(9))) AS quote, trade_date AS date, close,
               row_number() OVER (PARTITION BY upper(trim(quote, ' ' || chr(9))), trade_date
                                  ORDER BY fetched_at DESC, fetch_id DESC, close DESC) AS rn
        FROM daily_prices WHERE close IS NOT NULL AND NOT isnan(close)) t
    WHERE rn = 1
),
t AS (
    SELECT DISTINCT upper(trim(quote, ' ' || chr(9))) AS quote, target_date AS targetDate
    FROM move_targets WHERE target_date IS NOT NULL
),
w AS (
    SELECT t.quote, t.targetDate, CASE WHEN p.date < t.targetDate THEN 'b' ELSE 'a' END AS side, p.date, p.close,
           row_number() OVER (PARTITION BY t.quote, t.targetDate, CASE WHEN p.date < t.targetDate THEN 'b' ELSE 'a' END
                              ORDER BY p.date) AS i
    FROM t JOIN p ON p.quote = t.quote AND p.date BETWEEN t.targetDate - 27 AND t.targetDate + 27
     AND p.date <> t.targetDate
),
n AS (SELECT quote, targetDate, side, count(*) AS cnt FROM w GROUP BY ALL),
runs AS (
    SELECT s.quote, s.targetDate, s.side, s.date AS st, e.date AS en, e.i - s.i + 1 AS width, s.close - e.close AS amount
    FROM w s JOIN w e ON e.quote = s.quote AND e.targetDate = s.targetDate AND e.side = s.side AND e.i >= s.i + 2
),
best AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY quote, targetDate, side ORDER BY abs(amount) DESC, width, st) AS k
        FROM runs) x
    WHERE k = 1
)
SELECT t.quote, t.targetDate,
       CASE WHEN nb.cnt IS NULL THEN t.targetDate - 28 ELSE bb.st END AS bMoveStart,
       CASE WHEN nb.cnt IS NULL THEN t.targetDate ELSE bb.en END AS bMoveEnd,
       CASE WHEN nb.cnt IS NULL THEN 0.0 ELSE bb.amount END AS bMove,
       CASE WHEN na.cnt IS NULL THEN t.targetDate ELSE ba.st END AS aMoveStart,
       CASE WHEN na.cnt IS NULL THEN t.targetDate + 28 ELSE ba.en END AS aMoveEnd,
       CASE WHEN na.cnt IS NULL THEN 0.0 ELSE ba.amount END AS aMove
FROM t
LEFT JOIN n nb ON nb.quote = t.quote AND nb.targetDate = t.targetDate AND nb.side = 'b'
LEFT JOIN n na ON na.quote = t.quote AND na.targetDate = t.targetDate AND na.side = 'a'
LEFT JOIN best bb ON bb.quote = t.quote AND bb.targetDate = t.targetDate AND bb.side = 'b'
LEFT JOIN best ba ON ba.quote = t.quote AND ba.targetDate = t.targetDate AND ba.side = 'a'
