-- Flagship report at as_of 2026-03-10, written independently of the Spark
-- plan: window rows are ranked with row_number instead of struct minimums.
WITH p AS (
    SELECT quote, date, close
    FROM (
        SELECT upper(trim(quote, ' ' || chr(9))) AS quote, trade_date AS date, close,
               row_number() OVER (
                   PARTITION BY upper(trim(quote, ' ' || chr(9))), trade_date
                   ORDER BY fetched_at DESC, fetch_id DESC, close DESC) AS rn
        FROM daily_prices
        WHERE close IS NOT NULL AND NOT isnan(close)
    ) t
    WHERE rn = 1 AND date BETWEEN DATE '2022-03-10' AND DATE '2026-03-10'
),
r AS (
    SELECT DISTINCT upper(trim(quote, ' ' || chr(9))) AS quote, release_date AS relDate, CAST(qtr AS INTEGER) AS qtr
    FROM earnings_releases
    WHERE release_date IS NOT NULL AND qtr IS NOT NULL
      AND release_date BETWEEN DATE '2022-01-01' AND DATE '2025-12-31'
),
w AS (
    SELECT r.quote, r.relDate, r.qtr, CASE WHEN p.date < r.relDate THEN 'b' ELSE 'a' END AS side, p.date, p.close
    FROM r JOIN p ON p.quote = r.quote
     AND p.date BETWEEN r.relDate - 28 AND r.relDate + 28 AND p.date <> r.relDate
),
ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY quote, relDate, qtr, side ORDER BY close ASC, date ASC) AS rl,
           row_number() OVER (PARTITION BY quote, relDate, qtr, side ORDER BY close DESC, date ASC) AS rh
    FROM w
),
m AS (
    SELECT quote, relDate, qtr, side,
           max(CASE WHEN rl = 1 THEN date END) AS ld, max(CASE WHEN rl = 1 THEN close END) AS lc,
           max(CASE WHEN rh = 1 THEN date END) AS hd, max(CASE WHEN rh = 1 THEN close END) AS hc
    FROM ranked GROUP BY quote, relDate, qtr, side
)
SELECT r.quote, r.qtr, r.relDate,
       coalesce(least(b.ld, b.hd), DATE '1970-01-01') AS bMoveStart,
       coalesce(greatest(b.ld, b.hd), DATE '1970-01-02') AS bMoveEnd,
       coalesce(b.hc - b.lc, 0.0) AS bMove,
       coalesce(least(a.ld, a.hd), DATE '1970-01-01') AS aMoveStart,
       coalesce(greatest(a.ld, a.hd), DATE '1970-01-02') AS aMoveEnd,
       coalesce(a.hc - a.lc, 0.0) AS aMove
FROM r
LEFT JOIN m b ON b.quote = r.quote AND b.relDate = r.relDate AND b.qtr = r.qtr AND b.side = 'b'
LEFT JOIN m a ON a.quote = r.quote AND a.relDate = r.relDate AND a.qtr = r.qtr AND a.side = 'a'
