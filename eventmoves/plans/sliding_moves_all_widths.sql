-- Every run of three or more rows of each span-profile window.
WITH p AS (
    SELECT quote, date, close, adjClose FROM (
        SELECT upper(trim(quote, ' ' || chr(9))) AS quote, trade_date AS date, close, adj_close AS adjClose,
               row_number() OVER (PARTITION BY upper(trim(quote, ' ' || chr(9))), trade_date
                                  ORDER BY fetched_at DESC, fetch_id DESC, close DESC) AS rn
        FROM daily_prices WHERE close IS NOT NULL AND NOT isnan(close)) t
    WHERE rn = 1
),
rr AS (
    SELECT DISTINCT upper(trim(quote, ' ' || chr(9))) AS quote, release_date AS relDate, CAST(qtr AS INTEGER) AS qtr
    FROM earnings_releases WHERE release_date IS NOT NULL AND qtr IS NOT NULL
),
r AS (SELECT * FROM rr WHERE relDate > DATE '2022-01-01' AND relDate < DATE '2025-12-31'),
h AS (SELECT * FROM p WHERE date BETWEEN DATE '2021-03-10' AND DATE '2026-03-10'),
w AS (
    SELECT r.quote, r.relDate, r.qtr, CASE WHEN h.date < r.relDate THEN 'before' ELSE 'after' END AS side, h.date, h.close
    FROM r JOIN h ON h.quote = r.quote AND h.date BETWEEN r.relDate - 27 AND r.relDate + 27 AND h.date <> r.relDate
),
n AS (SELECT *, row_number() OVER (PARTITION BY quote, relDate, qtr, side ORDER BY date) AS i FROM w)
SELECT s.quote, s.relDate, s.qtr, s.side, s.date AS start, e.date AS "end", CAST(e.i - s.i + 1 AS INTEGER) AS width,
       s.close - e.close AS amount
FROM n s JOIN n e ON e.quote = s.quote AND e.relDate = s.relDate AND e.qtr = s.qtr AND e.side = s.side AND e.i >= s.i + 2
