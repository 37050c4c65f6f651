SELECT path, if(outcome IN ('verified', 'failed'), 'to_verify', outcome) AS state, newest_stamp,
       required_stamp
FROM {{verification local_files}}
