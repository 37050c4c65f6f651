(1000000 * CASE bar_interval
    WHEN '1s' THEN 1 WHEN '1m' THEN 60 WHEN '3m' THEN 180 WHEN '5m' THEN 300 WHEN '15m' THEN 900
    WHEN '30m' THEN 1800 WHEN '1h' THEN 3600 WHEN '2h' THEN 7200 WHEN '4h' THEN 14400
    WHEN '6h' THEN 21600 WHEN '8h' THEN 28800 WHEN '12h' THEN 43200 WHEN '1d' THEN 86400
    WHEN '3d' THEN 259200 WHEN '1w' THEN 604800 WHEN '1M' THEN 2592000 WHEN '1mo' THEN 2592000
END::BIGINT)
