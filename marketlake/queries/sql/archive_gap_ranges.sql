SELECT * FROM {{mirror_gaps}}
