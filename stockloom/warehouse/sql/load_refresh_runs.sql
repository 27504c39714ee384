SELECT r.*,
       (SELECT count(*) FROM load_refresh_lines l WHERE l.sync_no = r.sync_no AND changed) AS products_changed,
       (SELECT count(*) FROM load_refresh_lines l WHERE l.sync_no = r.sync_no AND changed AND load_status = 'loaded')
           + (SELECT count(*) FROM refresh_store_changes c WHERE c.sync_id = r.sync_id AND changed) AS numbers_changed
FROM refresh_ranges r
