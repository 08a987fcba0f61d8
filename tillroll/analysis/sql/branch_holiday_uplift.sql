-- uses: holiday_sales
SELECT *, CASE WHEN round(normal_sales_per_day, 6) != 0 THEN holiday_sales_per_day / normal_sales_per_day END AS uplift
FROM (
    SELECT branch,
        count(DISTINCT day) FILTER (is_holiday) AS holiday_days,
        count(DISTINCT day) FILTER (NOT is_holiday) AS normal_days,
        coalesce(sum(total) FILTER (is_holiday), 0) / nullif(holiday_days, 0) AS holiday_sales_per_day,
        coalesce(sum(total) FILTER (NOT is_holiday), 0) / nullif(normal_days, 0) AS normal_sales_per_day
    FROM holiday_sales
    WHERE branch IS NOT NULL AND day IS NOT NULL
    GROUP BY branch
)
