-- Reference result of drop_envelope_keys, in DuckDB SQL over the tables as views.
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
)
SELECT source, file_name, landed_at,
       list_sort(list_filter(json_keys(payload), lambda k: k NOT IN ('deviceCount', 'deviceDataLimit'))) AS device_ids
FROM obj
