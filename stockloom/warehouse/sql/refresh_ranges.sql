WITH reached AS (
    SELECT (row_number() OVER (ORDER BY run_at, sync_no))::INTEGER AS sync_id, sync_no, run_at, triggered_by,
           (SELECT coalesce(max(event_id), 0) FROM load_stock_events WHERE captured_at <= run_at) AS to_event_id
    FROM sync_runs
    WHERE status = 'done'
)
SELECT * EXCLUDE (to_event_id), lag(to_event_id, 1, 0) OVER (ORDER BY sync_id) AS from_event_id, to_event_id,
       to_event_id - from_event_id AS events_processed
FROM reached
