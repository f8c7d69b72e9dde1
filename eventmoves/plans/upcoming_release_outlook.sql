-- The next date of the current calendar, with the past moves of its quarter and the latest price.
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
calendar AS (
    SELECT upper(trim(quote, ' ' || chr(9))) AS quote, release_date, CAST(qtr AS INTEGER) AS qtr
    FROM earnings_releases WHERE release_date IS NOT NULL AND qtr IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY upper(trim(quote, ' ' || chr(9))), period ORDER BY scraped_at DESC, release_id DESC) = 1
),
coming AS (
    SELECT * FROM calendar WHERE release_date > DATE '2026-03-10'
    QUALIFY row_number() OVER (PARTITION BY quote ORDER BY release_date, qtr) = 1
)
SELECT c.quote, c.release_date AS relDate, c.qtr, count(s.b) AS bReleases, avg(s.b) AS avgBMove, max(s.b) AS maxBMove,
       count(s.a) AS aReleases, avg(s.a) AS avgAMove, max(s.a) AS maxAMove,
       (SELECT max(date) FROM p WHERE p.quote = c.quote AND date <= DATE '2026-03-10') AS lastDate,
       (SELECT arg_max(close, date) FROM p WHERE p.quote = c.quote AND date <= DATE '2026-03-10') AS lastClose
FROM coming c LEFT JOIN sides s ON s.quote = c.quote AND s.qtr = c.qtr
GROUP BY c.quote, c.release_date, c.qtr
