-- Rank of each release's moves among all four-week windows of its stock, by
-- listing every window and comparing it with every release.
WITH p AS (
    SELECT quote, date, close FROM (
        SELECT upper(trim(quote, ' ' || chr(9))) AS quote, trade_date AS date, close,
               row_number() OVER (PARTITION BY upper(trim(quote, ' ' || chr(9))), trade_date
                                  ORDER BY fetched_at DESC, fetch_id DESC, close DESC) AS rn
        FROM daily_prices WHERE close IS NOT NULL AND NOT isnan(close)) t
    WHERE rn = 1
),
h AS (SELECT * FROM p WHERE date BETWEEN DATE '2022-03-10' AND DATE '2026-03-10'),
r AS (
    SELECT DISTINCT upper(trim(quote, ' ' || chr(9))) AS quote, release_date AS relDate, CAST(qtr AS INTEGER) AS qtr
    FROM earnings_releases
    WHERE release_date BETWEEN DATE '2022-01-01' AND DATE '2025-12-31' AND qtr IS NOT NULL
),
sides AS (
    SELECT r.quote, r.relDate, r.qtr, max(h.close) FILTER (h.date < r.relDate) - min(h.close) FILTER (h.date < r.relDate) AS b,
           max(h.close) FILTER (h.date > r.relDate) - min(h.close) FILTER (h.date > r.relDate) AS a
    FROM r LEFT JOIN h ON h.quote = r.quote AND h.date BETWEEN r.relDate - 28 AND r.relDate + 28
    GROUP BY ALL
),
windows AS (
    SELECT s.quote, s.date, max(e.close) - min(e.close) AS size
    FROM h s JOIN h e ON e.quote = s.quote AND e.date BETWEEN s.date AND s.date + 27
    WHERE s.date + 27 <= DATE '2026-03-10'
    GROUP BY ALL
)
SELECT m.quote, m.qtr, m.relDate, coalesce(m.b, 0.0) AS bMove, coalesce(m.a, 0.0) AS aMove, count(w.size) AS windows,
       CASE WHEN m.b IS NOT NULL AND count(w.size) > 0 THEN count(w.size) FILTER (w.size < m.b) / count(w.size) END AS bShare,
       CASE WHEN m.a IS NOT NULL AND count(w.size) > 0 THEN count(w.size) FILTER (w.size < m.a) / count(w.size) END AS aShare
FROM sides m LEFT JOIN windows w ON w.quote = m.quote
GROUP BY m.quote, m.qtr, m.relDate, m.b, m.a
