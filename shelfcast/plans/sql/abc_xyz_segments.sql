SELECT * EXCLUDE (month_start) FROM period_segments WHERE month_start IS NULL
