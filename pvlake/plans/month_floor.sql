-- Reference result of month_floor, in DuckDB SQL over the tables as views.
SELECT period_end_time, CAST(date_trunc('month', period_end_time AT TIME ZONE 'UTC') AS DATE) AS month_start
FROM (SELECT DISTINCT period_end_time FROM readings_archive)
