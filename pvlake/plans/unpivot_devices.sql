-- Reference result of unpivot_devices, in DuckDB SQL over the tables as views.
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
),
obj AS (
    SELECT * FROM checked WHERE is_object
),
dev AS (
    SELECT source, file_name, landed_at, poll_ts, k AS device_id, payload -> ('$."' || k || '"') AS device
    FROM (SELECT *, unnest(json_keys(payload)) AS k FROM obj)
    WHERE k NOT IN ('deviceCount', 'deviceDataLimit')
)
SELECT source, file_name, landed_at, device_id FROM dev
