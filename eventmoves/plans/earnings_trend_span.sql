-- Span-profile report at as_of 2026-03-10 by brute force: every run of at
-- least three rows of each window is listed and the best one is ranked.
WITH p AS (
    SELECT quote, date, close FROM (
        SELECT upper(trim(quote, ' ' || chr(9))) AS quote, trade_date AS date, close,
               row_number() OVER (PARTITION BY upper(trim(quote, ' ' || chr(9))), trade_date
                                  ORDER BY fetched_at DESC, fetch_id DESC, close DESC) AS rn
        FROM daily_prices WHERE close IS NOT NULL AND NOT isnan(close)) t
    WHERE rn = 1 AND date BETWEEN DATE '2021-03-10' AND DATE '2026-03-10'
),
r AS (
    SELECT DISTINCT upper(trim(quote, ' ' || chr(9))) AS quote, release_date AS relDate, CAST(qtr AS INTEGER) AS qtr
    FROM earnings_releases
    WHERE release_date IS NOT NULL AND qtr IS NOT NULL
      AND release_date > DATE '2022-01-01' AND release_date < DATE '2025-12-31'
),
w AS (
    SELECT r.quote, r.relDate, r.qtr, CASE WHEN p.date < r.relDate THEN 'b' ELSE 'a' END AS side, p.date, p.close,
           row_number() OVER (PARTITION BY r.quote, r.relDate, r.qtr, CASE WHEN p.date < r.relDate THEN 'b' ELSE 'a' END
                              ORDER BY p.date) AS i
    FROM r JOIN p ON p.quote = r.quote AND p.date BETWEEN r.relDate - 27 AND r.relDate + 27 AND p.date <> r.relDate
),
n AS (SELECT quote, relDate, qtr, side, count(*) AS cnt FROM w GROUP BY ALL),
runs AS (
    SELECT s.quote, s.relDate, s.qtr, s.side, s.date AS st, e.date AS en, e.i - s.i + 1 AS width, s.close - e.close AS amount
    FROM w s JOIN w e ON e.quote = s.quote AND e.relDate = s.relDate AND e.qtr = s.qtr AND e.side = s.side AND e.i >= s.i + 2
),
best AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY quote, relDate, qtr, side ORDER BY abs(amount) DESC, width, st) AS k
        FROM runs) t
    WHERE k = 1
)
SELECT r.quote, r.qtr, r.relDate,
       CASE WHEN nb.cnt IS NULL THEN r.relDate - 28 ELSE bb.st END AS bMoveStart,
       CASE WHEN nb.cnt IS NULL THEN r.relDate ELSE bb.en END AS bMoveEnd,
       CASE WHEN nb.cnt IS NULL THEN 0.0 ELSE bb.amount END AS bMove,
       CASE WHEN na.cnt IS NULL THEN r.relDate ELSE ba.st END AS aMoveStart,
       CASE WHEN na.cnt IS NULL THEN r.relDate + 28 ELSE ba.en END AS aMoveEnd,
       CASE WHEN na.cnt IS NULL THEN 0.0 ELSE ba.amount END AS aMove
FROM r
LEFT JOIN n nb ON nb.quote = r.quote AND nb.relDate = r.relDate AND nb.qtr = r.qtr AND nb.side = 'b'
LEFT JOIN n na ON na.quote = r.quote AND na.relDate = r.relDate AND na.qtr = r.qtr AND na.side = 'a'
LEFT JOIN best bb ON bb.quote = r.quote AND bb.relDate = r.relDate AND bb.qtr = r.qtr AND bb.side = 'b'
LEFT JOIN best ba ON ba.quote = r.quote AND ba.relDate = r.relDate AND ba.qtr = r.qtr AND ba.side = 'a'
