-- Reference result of archive_high_watermark, in DuckDB SQL over the tables as views.
SELECT max(period_end_time) AS latest, count(*) AS rows FROM readings_archive
