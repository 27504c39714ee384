WITH records AS (
    SELECT load_status, timezone('UTC', added_at) AS listed_at,
           date_trunc('week', timezone('UTC', captured_at))::DATE AS arrival_week
    FROM validate_staged_records
    LEFT JOIN item_list USING (item_no)
), weeks AS (
    SELECT DISTINCT arrival_week AS week_start FROM records
), settled AS (
    SELECT *, CASE load_status
        WHEN 'skipped' THEN arrival_week
        WHEN 'loaded' THEN (SELECT min(week_start) FROM weeks
                            WHERE week_start >= arrival_week AND listed_at < week_start + 7)
    END AS last_week
    FROM records
), passes AS (
    SELECT week_start, count(*) AS rows_read,
           count(*) FILTER (last_week = week_start AND load_status = 'loaded') AS rows_loaded,
           count(*) FILTER (last_week IS DISTINCT FROM week_start) AS rows_rejected,
           count(*) FILTER (load_status = 'skipped') AS rows_skipped
    FROM weeks
    JOIN settled ON week_start BETWEEN arrival_week AND coalesce(last_week, DATE '9999-12-31')
    GROUP BY week_start
)
SELECT (row_number() OVER (ORDER BY week_start))::INTEGER AS etl_run_id, *,
       (sum(rows_loaded) OVER (ORDER BY week_start))::BIGINT AS last_event_id
FROM passes
