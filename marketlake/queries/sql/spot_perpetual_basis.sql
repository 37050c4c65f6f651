WITH closes AS {{hourly_closes}}, pairs AS (
    SELECT symbol, {{day ts_event}} AS trade_date,
           10000 * (um.close - spot.close) / spot.close AS basis
    FROM closes spot JOIN closes um USING (symbol, ts_event)
    WHERE spot.trade_type = 'spot' AND um.trade_type = 'um'
), paid AS (
    SELECT symbol, {{day ts_event}} AS trade_date, sum(funding_rate) AS funding_sum
    FROM {{funding_rates}} WHERE trade_type = 'um' GROUP BY ALL
)
SELECT symbol, trade_date, count(*) AS hours, avg(basis) AS mean_basis_bps,
       min(basis) AS min_basis_bps, max(basis) AS max_basis_bps, funding_sum
FROM pairs LEFT JOIN paid USING (symbol, trade_date) GROUP BY ALL
