-- uses: holiday_sales
SELECT count(DISTINCT day) AS total_days,
    count(DISTINCT day) FILTER (is_holiday) AS holiday_days,
    count(DISTINCT day) FILTER (NOT is_holiday) AS normal_days,
    count(*) FILTER (is_holiday) AS holiday_rows
FROM holiday_sales
