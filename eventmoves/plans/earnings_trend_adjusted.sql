-- Flagship report on adjusted closes of the rows of record.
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
    SELECT r.quote, r.relDate, r.qtr, CASE WHEN h.date < r.relDate THEN 'before' ELSE 'after' END AS side, h.date, h.adjClose AS v
    FROM r JOIN h ON h.quote = r.quote AND h.date BETWEEN r.relDate - 28 AND r.relDate + 28 AND h.date <> r.relDate AND h.adjClose IS NOT NULL AND NOT isnan(h.adjClose)
),
ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY quote, relDate, qtr, side ORDER BY v ASC, date ASC) AS rl,
           row_number() OVER (PARTITION BY quote, relDate, qtr, side ORDER BY v DESC, date ASC) AS rh
    FROM w
),
m AS (
    SELECT quote, relDate, qtr, side,
           max(CASE WHEN rl = 1 THEN date END) AS ld, max(CASE WHEN rl = 1 THEN v END) AS lc,
           max(CASE WHEN rh = 1 THEN date END) AS hd, max(CASE WHEN rh = 1 THEN v END) AS hc
    FROM ranked GROUP BY quote, relDate, qtr, side
),
report AS (
    SELECT r.quote, r.qtr, r.relDate,
           coalesce(least(b.ld, b.hd), DATE '1970-01-01') AS bMoveStart,
           coalesce(greatest(b.ld, b.hd), DATE '1970-01-02') AS bMoveEnd,
           coalesce(b.hc - b.lc, 0.0) AS bMove,
           coalesce(least(a.ld, a.hd), DATE '1970-01-01') AS aMoveStart,
           coalesce(greatest(a.ld, a.hd), DATE '1970-01-02') AS aMoveEnd,
           coalesce(a.hc - a.lc, 0.0) AS aMove
    FROM r
    LEFT JOIN m b ON b.quote = r.quote AND b.relDate = r.relDate AND b.qtr = r.qtr AND b.side = 'before'
    LEFT JOIN m a ON a.quote = r.quote AND a.relDate = r.relDate AND a.qtr = r.qtr AND a.side = 'after'
)
SELECT * FROM report
