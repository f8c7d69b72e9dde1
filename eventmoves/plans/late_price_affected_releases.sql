-- Flagship releases with a price fetched after 2026-06-01 in their window.
WITH rr AS (
    SELECT DISTINCT upper(trim(quote, ' ' || chr(9))) AS quote, release_date AS relDate, CAST(qtr AS INTEGER) AS qtr
    FROM earnings_releases WHERE release_date IS NOT NULL AND qtr IS NOT NULL
),
r AS (SELECT * FROM rr WHERE relDate BETWEEN DATE '2022-01-01' AND DATE '2025-12-31'),
late AS (
    SELECT DISTINCT upper(trim(quote, ' ' || chr(9))) AS quote, trade_date AS date
    FROM daily_prices
    WHERE fetched_at > TIMESTAMPTZ '2026-06-01 00:00:00+00' AND close IS NOT NULL AND NOT isnan(close)
      AND trade_date BETWEEN DATE '2022-03-10' AND DATE '2026-03-10'
)
SELECT DISTINCT r.quote, r.qtr, r.relDate
FROM r JOIN late l ON l.quote = r.quote AND l.date BETWEEN r.relDate - 28 AND r.relDate + 28 AND l.date <> r.relDate
