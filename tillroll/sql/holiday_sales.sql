-- uses: sales, calendar
-- The sales with their holiday flag and name.
SELECT sales.*, month_day IS NOT NULL AS is_holiday, holiday_name
FROM sales LEFT JOIN calendar ON month_day = strftime(day, '%m-%d')
