-- Prices in each window of each flagship release, for the flagship and span ranges.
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
r AS (SELECT * FROM rr WHERE relDate BETWEEN DATE '2022-01-01' AND DATE '2025-12-31')
SELECT r.quote, r.qtr, r.relDate,
       CAST((SELECT count(*) FROM p WHERE p.quote = r.quote AND p.date BETWEEN r.relDate - 28 AND r.relDate - 1
             AND p.date BETWEEN DATE '2022-03-10' AND DATE '2026-03-10') AS INTEGER) AS bRows,
       CAST((SELECT count(*) FROM p WHERE p.quote = r.quote AND p.date BETWEEN r.relDate + 1 AND r.relDate + 28
             AND p.date BETWEEN DATE '2022-03-10' AND DATE '2026-03-10') AS INTEGER) AS aRows,
       CAST((SELECT count(*) FROM p WHERE p.quote = r.quote AND p.date BETWEEN r.relDate - 27 AND r.relDate - 1
             AND p.date BETWEEN DATE '2021-03-10' AND DATE '2026-03-10') AS INTEGER) AS spanBRows,
       CAST((SELECT count(*) FROM p WHERE p.quote = r.quote AND p.date BETWEEN r.relDate + 1 AND r.relDate + 27
             AND p.date BETWEEN DATE '2021-03-10' AND DATE '2026-03-10') AS INTEGER) AS spanARows
FROM r
