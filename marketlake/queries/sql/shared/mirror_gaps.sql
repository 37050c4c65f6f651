(WITH file_days AS (
    SELECT *, CASE WHEN is_data THEN file_day END AS day
    FROM {{series_files local_files}} WHERE frequency = 'daily'
)
SELECT * FROM {{day_gaps file_days}})
