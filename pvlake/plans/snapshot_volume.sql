-- Reference result of snapshot_volume, in DuckDB SQL over the tables as views.
WITH scan AS (
    SELECT source, file_name, landed_at,
           TRY_CAST(NULLIF(regexp_extract(file_name, '([0-9]+)\.json(\.gz)?$', 1), '') AS BIGINT) AS poll_ts,
           payload
    FROM gateway_snapshots
    WHERE regexp_matches(file_name, '\.json(\.gz)?$')
),
checked AS (
    SELECT *, CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END AS is_object
    FROM scan
)
SELECT source,
       CASE WHEN poll_ts BETWEEN -62135596800 AND 253402300799 THEN CAST(to_timestamp(poll_ts) AT TIME ZONE 'UTC' AS DATE) END AS poll_date,
       count(*) AS files, sum(octet_length(encode(payload))) AS payload_bytes, count(*) FILTER (WHERE NOT is_object) AS invalid_payloads
FROM checked GROUP BY ALL
