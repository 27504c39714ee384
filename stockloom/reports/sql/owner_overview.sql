WITH recent AS (
    SELECT coalesce(sum(units_sold) FILTER (channel = 'in-store'), 0)::BIGINT AS in_store_units,
           coalesce(sum(sales_value) FILTER (channel = 'in-store'), 0) AS in_store_value,
           coalesce(sum(units_sold) FILTER (channel = 'online'), 0)::BIGINT AS online_units,
           coalesce(sum(sales_value) FILTER (channel = 'online'), 0) AS online_value
    FROM daily_sales
    WHERE full_date > DATE '2026-04-23'
), sold_out AS (
    SELECT (SELECT count(*) FROM physical_stores) AS store_count, count(*) AS empty_shelves,
           count(DISTINCT store_code) AS stores_with_empty_shelves
    FROM stock_by_store
    WHERE in_store_quantity = 0
)
SELECT * FROM recent POSITIONAL JOIN sold_out POSITIONAL JOIN data_completeness
