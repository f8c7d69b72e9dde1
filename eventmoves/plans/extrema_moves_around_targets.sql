-- High-to-low moves in the 28 days before and after each distinct target.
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
    FROM t JOIN p ON p.quote = t.quote AND p.date BETWEEN t.targetDate - 28 AND t.targetDate + 28
     AND p.date <> t.targetDate
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY quote, targetDate, side ORDER BY close, date) AS rl,
              row_number() OVER (PARTITION BY quote, targetDate, side ORDER BY close DESC, date) AS rh
    FROM w
),
m AS (
    SELECT quote, targetDate, side,
           max(CASE WHEN rl = 1 THEN date END) AS ld, max(CASE WHEN rl = 1 THEN close END) AS lc,
           max(CASE WHEN rh = 1 THEN date END) AS hd, max(CASE WHEN rh = 1 THEN close END) AS hc
    FROM ranked GROUP BY quote, targetDate, side
)
SELECT t.quote, t.targetDate,
       coalesce(least(b.ld, b.hd), DATE '1970-01-01') AS bMoveStart,
       coalesce(greatest(b.ld, b.hd), DATE '1970-01-02') AS bMoveEnd,
       coalesce(b.hc - b.lc, 0.0) AS bMove,
       coalesce(least(a.ld, a.hd), DATE '1970-01-01') AS aMoveStart,
       coalesce(greatest(a.ld, a.hd), DATE '1970-01-02') AS aMoveEnd,
       coalesce(a.hc - a.lc, 0.0) AS aMove
FROM t
LEFT JOIN m b ON b.quote = t.quote AND b.targetDate = t.targetDate AND b.side = 'b'
LEFT JOIN m a ON a.quote = t.quote AND a.targetDate = t.targetDate AND a.side = 'a'
