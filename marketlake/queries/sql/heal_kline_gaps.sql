WITH opens AS (
    SELECT * FROM {{neighbouring_opens}} WHERE bar_interval NOT IN ('1M', '1mo')
), candles AS (
    SELECT trade_type, symbol, bar_interval, {{integer entry ->> 0}} * 1000 AS missing,
           {{number entry ->> 5}} AS volume, response_id
    FROM {{entries klines}}
    QUALIFY row_number() OVER (PARTITION BY trade_type, symbol, bar_interval, missing
                               ORDER BY response_id DESC, position DESC) = 1
), gaps AS (
    SELECT trade_type, symbol, bar_interval, a, count(*) AS size, count(response_id) AS fetched,
           sum(volume) AS volume
    FROM (SELECT *, unnest(range(a + step, b, step)) AS missing FROM opens)
    LEFT JOIN candles USING (trade_type, symbol, bar_interval, missing)
    GROUP BY ALL
)
SELECT trade_type, symbol, bar_interval, count(a) AS gaps_found,
       count(*) FILTER (size = fetched) AS gaps_filled,
       coalesce(sum(size), 0)::BIGINT AS klines_missing,
       coalesce(sum(fetched), 0)::BIGINT AS klines_fetched, sum(volume) AS fetched_volume,
       CASE WHEN gaps_found = 0 THEN 'complete' WHEN gaps_filled = gaps_found THEN 'healed'
            ELSE 'partial' END AS status
FROM (SELECT DISTINCT trade_type, symbol, bar_interval FROM opens)
LEFT JOIN gaps USING (trade_type, symbol, bar_interval)
GROUP BY trade_type, symbol, bar_interval
