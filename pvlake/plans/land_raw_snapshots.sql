-- Reference result of land_raw_snapshots, in DuckDB SQL over the tables as views.
SELECT source, file_name, poll_ts,
       CASE WHEN poll_ts BETWEEN -62135596800 AND 253402300799 THEN CAST(to_timestamp(poll_ts) AT TIME ZONE 'UTC' AS DATE) END AS poll_date,
       payload
FROM (SELECT *, TRY_CAST(NULLIF(regexp_extract(file_name, '([0-9]+)\.json(\.gz)?$', 1), '') AS BIGINT) AS poll_ts FROM gateway_snapshots)
