(SELECT * FROM {{inventory $1}} WHERE series_folder IS NOT NULL)
