-- Reference result of reading_gaps, in DuckDB SQL over the tables as views.
SELECT serial_number, gap_start, gap_end, gap_s, CAST(round(gap_s / 900.0) AS BIGINT) - 1 AS missing_periods
FROM (
    SELECT serial_number, gap_start, period_end_time AS gap_end,
           CAST(epoch(period_end_time) - epoch(gap_start) AS BIGINT) AS gap_s
    FROM (SELECT serial_number, period_end_time,
                 lag(period_end_time) OVER (PARTITION BY serial_number ORDER BY period_end_time) AS gap_start
          FROM readings_archive)
    WHERE gap_start IS NOT NULL
)
WHERE gap_s * 2 > 3 * 900
