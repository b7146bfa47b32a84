-- Reference result of archive_partition_stats, in DuckDB SQL over the tables as views.
SELECT year, month, count(*) AS rows, count(DISTINCT serial_number) AS serials,
       min(period_end_time) AS first_end, max(period_end_time) AS last_end, sum(joules_produced) AS joules
FROM readings_archive GROUP BY year, month
