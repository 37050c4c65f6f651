coalesce(list_position(['archive', 'api_filled', 'ws_stream'], source), 4), source
