WITH missing AS (
    SELECT *, if(bar_interval IN ('1M', '1mo'), epoch_us(make_timestamp(a) + to_months(steps::INT)),
                 a + steps * step) AS open_time
    FROM (SELECT *, unnest(range(1, (b - a) // step + 2)) AS steps FROM {{neighbouring_opens}})
)
SELECT trade_type, symbol, bar_interval, min(open_time) AS gap_start, b AS gap_end,
       count(*) AS gap_size
FROM missing WHERE open_time < b GROUP BY ALL
