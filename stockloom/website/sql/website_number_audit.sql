WITH last_lines AS (
    SELECT * FROM load_refresh_lines
    QUALIFY row_number() OVER (PARTITION BY item_no ORDER BY run_at DESC, sync_no DESC) = 1
), rebuilt AS (
    SELECT w.item_no, run_at AS synced_at, coalesce(after_qty, 0) AS synced_qty, available_quantity,
           (SELECT coalesce(sum(units), 0)::BIGINT FROM stage_checkout_items c
            WHERE c.item_no = w.item_no AND outcome = 'paid' AND units > 0
              AND event_ts > coalesce(run_at, TIMESTAMPTZ '-infinity')) AS paid_units
    FROM web_products w
    LEFT JOIN last_lines USING (item_no)
)
SELECT item_no, synced_at, synced_qty, paid_units, greatest(synced_qty - paid_units, 0) AS expected_quantity,
       available_quantity::BIGINT AS available_quantity, available_quantity <> expected_quantity AS differs
FROM rebuilt
