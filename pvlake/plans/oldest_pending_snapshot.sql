-- Reference result of oldest_pending_snapshot, in DuckDB SQL over the tables as views.
WITH scan AS (
    SELECT source, file_name, landed_at,
           TRY_CAST(NULLIF(regexp_extract(file_name, '([0-9]+)\.json(\.gz)?$', 1), '') AS BIGINT) AS poll_ts,
           payload
    FROM gateway_snapshots
    WHERE regexp_matches(file_name, '\.json(\.gz)?$')
)
SELECT source, min(poll_ts) AS oldest_poll_ts, count(*) AS pending_files FROM scan GROUP BY source
