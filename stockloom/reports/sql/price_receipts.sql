WITH priced AS (
    SELECT sale_no, units AS line_units,
           (SELECT arg_max(shelf_price, changed_at) FROM product_changes p
            WHERE p.item_no = l.item_no AND changed_at <= event_ts) AS price
    FROM stage_till_lines l
)
SELECT sale_no, count(*) AS line_count, count(*) FILTER (price IS NULL OR coalesce(line_units, 0) < 1) AS bad_lines,
       bad_lines = 0 AS accepted, if(accepted, sum(line_units), NULL)::BIGINT AS units,
       if(accepted, sum(line_units * price), NULL)::DECIMAL(38, 2) AS total
FROM priced
GROUP BY sale_no
