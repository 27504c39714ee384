WITH present AS (
    SELECT count(*) AS products, count(*) FILTER (overstated_by <> 0) AS out_of_date,
           count(*) FILTER (overstated_by > 0) AS overstated, count(*) FILTER (overstated_by < 0) AS understated
    FROM website_vs_actual
), recent AS (
    SELECT count(*) AS refreshes, count(*) FILTER (website_numbers_corrected > 0) AS with_corrections,
           coalesce(max(website_numbers_corrected), 0) AS most_corrected,
           coalesce(sum(units_overstated), 0)::BIGINT AS units_overstated
    FROM refresh_history
    WHERE run_at > TIMESTAMPTZ '2026-04-23 08:00:00+00'
)
SELECT present.*, (SELECT count(*) FROM unlisted_web_items) AS unlisted_online, recent.*
FROM present POSITIONAL JOIN recent
