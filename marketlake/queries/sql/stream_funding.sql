SELECT * FROM {{live_funding}}
