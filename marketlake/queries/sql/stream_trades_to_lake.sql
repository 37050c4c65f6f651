SELECT * FROM {{live_trades}}
