WITH illegal AS (
    SELECT web_order_ref, web_line_no, status, violation FROM status_step_violations WHERE violation = 'illegal_step'
)
SELECT web_order_ref, web_line_no, arg_max(status, progress) AS status, max(progress) <= 3 AS is_open,
       count(*)::INTEGER AS step_count, count(violation)::INTEGER AS illegal_steps, max(captured_at) AS last_step_at
FROM order_steps
LEFT JOIN illegal USING (web_order_ref, web_line_no, status)
GROUP BY web_order_ref, web_line_no
