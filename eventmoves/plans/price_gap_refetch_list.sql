-- Missing market days listed one by one; neighbours in the list of market days form a gap.
WITH p AS (
    SELECT quote, date, close FROM (
        SELECT upper(trim(quote, ' ' || chr(9))) AS quote, trade_date AS date, close,
               row_number() OVER (PARTITION BY upper(trim(quote, ' ' || chr(9))), trade_date
                                  ORDER BY fetched_at DESC, fetch_id DESC, close DESC) AS rn
        FROM daily_prices WHERE close IS NOT NULL AND NOT isnan(close)) t
    WHERE rn = 1
),
market AS (
    SELECT date, row_number() OVER (ORDER BY date) AS no
    FROM (SELECT DISTINCT date FROM p WHERE isodow(date) <= 5) t
),
span AS (SELECT quote, min(date) AS f, max(date) AS l FROM p GROUP BY quote),
missing AS (
    SELECT s.quote, m.date, m.no - row_number() OVER (PARTITION BY s.quote ORDER BY m.no) AS run
    FROM span s JOIN market m ON m.date > s.f AND m.date < s.l
    WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.quote = s.quote AND p.date = m.date)
)
SELECT quote, min(date) AS gapStart, max(date) AS gapEnd, CAST(count(*) AS INTEGER) AS days
FROM missing GROUP BY quote, run
