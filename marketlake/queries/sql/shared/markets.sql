(VALUES ('spot'), ('um'), ('cm')) markets(trade_type)
