-- Flagship report as it could have been computed on March 10 of each year
-- 2016 .. 2026: only price rows fetched and releases scraped before the end
-- of that day count.  Cut-offs are compared as microseconds since the epoch.
WITH runs AS (
    SELECT make_date(CAST(range AS INTEGER), 3, 10) AS "asOf" FROM range(2016, 2027)
),
p AS (
    SELECT "asOf", quote, date, close FROM (
        SELECT runs."asOf", upper(trim(d.quote, ' ' || chr(9))) AS quote, d.trade_date AS date, d.close,
               row_number() OVER (PARTITION BY runs."asOf", upper(trim(d.quote, ' ' || chr(9))), d.trade_date
                                  ORDER BY d.fetched_at DESC, d.fetch_id DESC, d.close DESC) AS rn
        FROM daily_prices d JOIN runs
          ON epoch_us(d.fetched_at) < epoch_us(CAST(runs."asOf" + 1 AS TIMESTAMP))
         AND d.trade_date BETWEEN CAST(runs."asOf" - INTERVAL 4 YEAR AS DATE) AND runs."asOf"
        WHERE d.close IS NOT NULL AND NOT isnan(d.close)) t
    WHERE rn = 1
),
r AS (
    SELECT DISTINCT runs."asOf", upper(trim(e.quote, ' ' || chr(9))) AS quote, e.release_date AS relDate,
           CAST(e.qtr AS INTEGER) AS qtr
    FROM earnings_releases e JOIN runs
      ON epoch_us(e.scraped_at) < epoch_us(CAST(runs."asOf" + 1 AS TIMESTAMP))
     AND year(e.release_date) BETWEEN year(runs."asOf") - 4 AND year(runs."asOf") - 1
    WHERE e.release_date IS NOT NULL AND e.qtr IS NOT NULL
),
w AS (
    SELECT r."asOf", r.quote, r.relDate, r.qtr, CASE WHEN p.date < r.relDate THEN 'b' ELSE 'a' END AS side, p.date, p.close
    FROM r JOIN p ON p."asOf" = r."asOf" AND p.quote = r.quote
     AND p.date BETWEEN r.relDate - 28 AND r.relDate + 28 AND p.date <> r.relDate
),
ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY "asOf", quote, relDate, qtr, side ORDER BY close ASC, date ASC) AS rl,
           row_number() OVER (PARTITION BY "asOf", quote, relDate, qtr, side ORDER BY close DESC, date ASC) AS rh
    FROM w
),
m AS (
    SELECT "asOf", quote, relDate, qtr, side,
           max(CASE WHEN rl = 1 THEN date END) AS ld, max(CASE WHEN rl = 1 THEN close END) AS lc,
           max(CASE WHEN rh = 1 THEN date END) AS hd, max(CASE WHEN rh = 1 THEN close END) AS hc
    FROM ranked GROUP BY "asOf", quote, relDate, qtr, side
)
SELECT r."asOf", r.quote, r.qtr, r.relDate,
       coalesce(least(b.ld, b.hd), DATE '1970-01-01') AS bMoveStart,
       coalesce(greatest(b.ld, b.hd), DATE '1970-01-02') AS bMoveEnd,
       coalesce(b.hc - b.lc, 0.0) AS bMove,
       coalesce(least(a.ld, a.hd), DATE '1970-01-01') AS aMoveStart,
       coalesce(greatest(a.ld, a.hd), DATE '1970-01-02') AS aMoveEnd,
       coalesce(a.hc - a.lc, 0.0) AS aMove
FROM r
LEFT JOIN m b ON b."asOf" = r."asOf" AND b.quote = r.quote AND b.relDate = r.relDate AND b.qtr = r.qtr AND b.side = 'b'
LEFT JOIN m a ON a."asOf" = r."asOf" AND a.quote = r.quote AND a.relDate = r.relDate AND a.qtr = r.qtr AND a.side = 'a'
