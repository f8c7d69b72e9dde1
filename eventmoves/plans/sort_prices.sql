-- Prices of record with their position in each symbol's date order.
WITH p AS (
    SELECT quote, date, close, adjClose FROM (
        SELECT upper(trim(quote, ' ' || chr(9))) AS quote, trade_date AS date, close, adj_close AS adjClose,
               row_number() OVER (PARTITION BY upper(trim(quote, ' ' || chr(9))), trade_date
                                  ORDER BY fetched_at DESC, fetch_id DESC, close DESC) AS rn
        FROM daily_prices WHERE close IS NOT NULL AND NOT isnan(close)) t
    WHERE rn = 1
)
SELECT quote, date, close, adjClose, CAST(row_number() OVER (PARTITION BY quote ORDER BY date) AS INTEGER) AS rn
FROM p
