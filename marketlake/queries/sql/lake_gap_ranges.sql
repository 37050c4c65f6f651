WITH days AS {{lake_days}}
SELECT * FROM {{day_gaps days}}
