-- uses: holiday_sales
SELECT row_number() OVER (ORDER BY day)::INT AS place, day AS sale_date, holiday_name
FROM (SELECT DISTINCT day, holiday_name FROM holiday_sales WHERE is_holiday)
