SELECT source_system, reason, offending_value, count(*) AS records, sum(if(units > 0, units, 0))::BIGINT AS units,
       min(captured_at) AS first_captured_at, max(captured_at) AS last_captured_at, min(source_ref) AS example_ref
FROM rejected_records
GROUP BY source_system, reason, offending_value
