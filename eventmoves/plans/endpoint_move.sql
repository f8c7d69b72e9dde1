-- First-to-last close move of each flagship window.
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
r AS (SELECT * FROM rr WHERE relDate BETWEEN DATE '2022-01-01' AND DATE '2025-12-31'),
h AS (SELECT * FROM p WHERE date BETWEEN DATE '2022-03-10' AND DATE '2026-03-10'),
w AS (
    SELECT r.quote, r.relDate, r.qtr, CASE WHEN h.date < r.relDate THEN 'before' ELSE 'after' END AS side, h.date, h.close
    FROM r JOIN h ON h.quote = r.quote AND h.date BETWEEN r.relDate - 28 AND r.relDate + 28 AND h.date <> r.relDate
),
ends AS (
    SELECT *, row_number() OVER (PARTITION BY quote, relDate, qtr, side ORDER BY date) AS f,
              row_number() OVER (PARTITION BY quote, relDate, qtr, side ORDER BY date DESC) AS l
    FROM w
)
SELECT quote, relDate, qtr, side,
       max(CASE WHEN f = 1 THEN date END) AS start, max(CASE WHEN l = 1 THEN date END) AS "end",
       max(CASE WHEN f = 1 THEN close END) - max(CASE WHEN l = 1 THEN close END) AS amount
FROM ends GROUP BY quote, relDate, qtr, side
