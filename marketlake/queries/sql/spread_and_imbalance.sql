SELECT * FROM {{hourly_quotes}}
