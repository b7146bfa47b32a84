-- Reference result of explode_channels, in DuckDB SQL over the tables as views.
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
),
devf AS (
    SELECT source, file_name, landed_at, device_id, device,
           coalesce(json_type(device) = 'OBJECT', false) AS is_obj,
           CASE WHEN json_type(device, '$.devName') = 'VARCHAR' THEN device ->> '$.devName' END AS dev_name,
           CASE WHEN json_type(device, '$.sn') = 'VARCHAR' THEN device ->> '$.sn' END AS serial_number,
           CASE WHEN json_type(device, '$.active') = 'BOOLEAN' THEN CAST(device ->> '$.active' AS BOOLEAN) END AS active,
           CASE WHEN json_type(device, '$.modGone') = 'BOOLEAN' THEN CAST(device ->> '$.modGone' AS BOOLEAN) END AS mod_gone,
           CASE WHEN json_type(device, '$.channels') = 'ARRAY' THEN CAST(json_array_length(device, '$.channels') AS INTEGER) END AS channel_count
    FROM dev
),
expl AS (
    SELECT source, file_name, landed_at, device_id, dev_name, serial_number,
           unnest(CASE WHEN coalesce(channel_count, 0) > 0 THEN json_extract(device, '$.channels[*]') ELSE [NULL] END) AS channel
    FROM devf
)
SELECT source, file_name, landed_at, device_id, dev_name, serial_number, CASE WHEN json_type(channel, '$.chanEid') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(channel ->> '$.chanEid' AS BIGINT) END AS chan_eid, CASE WHEN json_type(channel, '$.created') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(channel ->> '$.created' AS BIGINT) END AS created FROM expl
