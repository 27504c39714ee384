WITH totals AS (
    SELECT count(*) AS blocked_items, coalesce(sum(units), 0)::BIGINT AS blocked_units,
           coalesce(sum(units * unit_price), 0)::DECIMAL(38, 2) AS blocked_value,
           (SELECT coalesce(sum(units_sold), 0)::BIGINT FROM daily_sales
            WHERE channel = 'online' AND full_date > DATE '2026-04-23') AS online_units
    FROM load_stock_events
    JOIN listed_products USING (product_code)
    WHERE event_type = 'checkout_blocked' AND business_date > DATE '2026-04-23'
)
SELECT *, (round(10000 * blocked_units / nullif(online_units + blocked_units, 0))::BIGINT * 0.0001)::DECIMAL(18, 4)
              AS share_of_online_demand
FROM totals
