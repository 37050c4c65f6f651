make_timestamp($1)::DATE
