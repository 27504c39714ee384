WITH days AS (
    SELECT DATE '2020-01-01' + number::INTEGER AS full_date FROM range(5844) numbers(number)
), trade AS (
    SELECT timezone('Australia/Sydney', event_ts)::DATE AS full_date, count(*) AS lines
    FROM stage_till_lines
    GROUP BY ALL
)
SELECT strftime(full_date, '%Y%m%d')::INTEGER AS date_key, full_date, day(full_date)::INTEGER AS day_of_month,
       dayname(full_date) AS day_name, isodow(full_date) > 5 AS is_weekend, week(full_date)::INTEGER AS week_of_year,
       month(full_date)::INTEGER AS month_number, monthname(full_date) AS month_name,
       quarter(full_date)::INTEGER AS "quarter", year(full_date)::INTEGER AS "year",
       coalesce(lines, 0) AS till_line_count
FROM days
LEFT JOIN trade USING (full_date)
