-- Reference result of daily_energy, in DuckDB SQL over the tables as views.
SELECT serial_number, CAST(period_end_time AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) AS readings, sum(joules_produced) AS joules, sum(joules_produced) / 3600.0 AS watt_hours
FROM readings_archive
GROUP BY ALL
