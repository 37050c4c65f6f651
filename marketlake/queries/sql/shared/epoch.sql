({{integer $1}} * CASE WHEN {{integer $1}} < 1000000000000000 THEN 1000 ELSE 1 END)
