SELECT *,
       if(date_count = 0, 100, round_even(1000 * date_count / (date_count + missing_count), 0) / 10)
              AS completeness_pct,
       missing_count = 0 AND corrupt_count = 0 AS is_healthy
FROM {{series_coverage}}
