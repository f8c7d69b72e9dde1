-- Per normalized symbol: stored rows, fetches, unusable closes, exact
-- copies, revised days, weekend days and the date span.
WITH d AS (
    SELECT upper(trim(quote, ' ' || chr(9))) AS q, *
    FROM daily_prices
),
copies AS (
    SELECT q, sum(c - 1) AS copyRows FROM (
        SELECT q, count(*) AS c FROM d
        GROUP BY q, quote, trade_date, open, high, low, close, volume, adj_close, fetched_at, fetch_id) t
    GROUP BY q
),
days AS (
    SELECT q, trade_date, count(DISTINCT CASE WHEN close IS NOT NULL AND NOT isnan(close) THEN close END) AS closes
    FROM d GROUP BY q, trade_date
)
SELECT d.q AS quote, count(*) AS rows, count(DISTINCT fetch_id) AS fetches,
       count(*) FILTER (WHERE close IS NULL) AS nullCloseRows,
       count(*) FILTER (WHERE isnan(close)) AS nanCloseRows,
       max(c.copyRows) AS copyRows,
       (SELECT count(*) FROM days x WHERE x.q = d.q AND x.closes >= 2) AS revisedDays,
       count(DISTINCT trade_date) FILTER (WHERE dayofweek(trade_date) IN (0, 6)) AS weekendDays,
       min(trade_date) AS firstDate, max(trade_date) AS lastDate
FROM d JOIN copies c ON c.q = d.q
GROUP BY d.q
