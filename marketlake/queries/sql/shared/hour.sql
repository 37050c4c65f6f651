epoch_us(date_trunc('hour', make_timestamp($1)))
