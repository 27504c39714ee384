WITH counts AS (
    SELECT (SELECT count(*) FROM rejected_records) AS rejected_rows, count(*) AS compared_pairs,
           count(*) FILTER (status = 'match') AS matching_pairs, count(*) FILTER (status <> 'match') AS mismatched_pairs
    FROM stock_reconciliation
)
SELECT *, rejected_rows + mismatched_pairs > 0 AS incomplete FROM counts
