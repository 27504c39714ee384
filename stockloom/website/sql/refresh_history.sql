WITH gaps AS (
    SELECT *, (epoch_us(run_at) - epoch_us(lag(run_at) OVER (ORDER BY sync_id))) / 1e6 AS seconds_since_previous,
           lag(triggered_by) OVER (ORDER BY sync_id) AS previous_trigger
    FROM refresh_ranges
), errors AS (
    SELECT sync_no, before_qty - after_qty AS excess FROM load_refresh_lines WHERE load_status = 'loaded'
)
SELECT sync_id, sync_no, run_at, triggered_by, events_processed, seconds_since_previous,
       if(triggered_by = 'scheduled' AND previous_trigger = 'scheduled',
          seconds_since_previous BETWEEN 179.4 AND 180.6, NULL) AS on_cadence,
       count(*) FILTER (excess <> 0) AS website_numbers_corrected,
       count(*) FILTER (excess > 0) AS products_too_high, count(*) FILTER (excess < 0) AS products_too_low,
       sum(if(excess > 0, excess, 0))::BIGINT AS units_overstated,
       sum(if(excess < 0, -excess, 0))::BIGINT AS units_understated
FROM gaps
LEFT JOIN errors USING (sync_no)
GROUP BY ALL
