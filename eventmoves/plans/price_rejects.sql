-- Stored price rows without a usable close.
SELECT fetch_id AS fetchId, quote, trade_date AS tradeDate,
       CASE WHEN close IS NULL THEN 'null_close' ELSE 'nan_close' END AS reason
FROM daily_prices
WHERE close IS NULL OR isnan(close)
