-- Reference result of flush_due, in DuckDB SQL over the tables as views.
WITH scan AS (
    SELECT source, file_name, landed_at,
           TRY_CAST(NULLIF(regexp_extract(file_name, '([0-9]+)\.json(\.gz)?$', 1), '') AS BIGINT) AS poll_ts,
           payload
    FROM gateway_snapshots
    WHERE regexp_matches(file_name, '\.json(\.gz)?$')
),
pending AS (
    SELECT source, min(poll_ts) AS oldest_poll_ts FROM scan GROUP BY source
),
as_of AS (
    SELECT greatest(max(CAST(floor(epoch(landed_at)) AS BIGINT)), max(poll_ts)) AS t FROM scan
),
aged AS (
    SELECT p.source, p.oldest_poll_ts, (SELECT t FROM as_of) - p.oldest_poll_ts AS age_s,
           CAST(coalesce(g.flush_every_n_minutes, 15) AS INTEGER) AS n
    FROM pending p LEFT JOIN gateways g USING (source)
)
SELECT source, oldest_poll_ts, age_s, n, coalesce(round_even(age_s / 60.0, 0) > n, false) AS due
FROM aged
