-- Reference result of decode_snapshot_json, in DuckDB SQL over the tables as views.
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
SELECT source, file_name, landed_at, poll_ts, is_object,
       CASE WHEN is_object THEN CAST(len(list_filter(json_keys(payload), lambda k: k NOT IN ('deviceCount', 'deviceDataLimit'))) AS INTEGER) END AS n_devices,
       CASE WHEN is_object AND json_type(payload, '$.deviceCount') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(payload ->> '$.deviceCount' AS BIGINT) END AS device_count
FROM checked
