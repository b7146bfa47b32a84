-- Reference result of poll_time_from_name, in DuckDB SQL over the tables as views.
SELECT file_name,
       TRY_CAST(NULLIF(regexp_extract(file_name, '([0-9]+)\.json(\.gz)?$', 1), '') AS BIGINT) AS poll_ts
FROM (SELECT DISTINCT file_name FROM gateway_snapshots)
