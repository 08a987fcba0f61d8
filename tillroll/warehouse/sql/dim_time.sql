-- uses: holiday_sales
SELECT DISTINCT day AS date_id, isodow(day)::TINYINT AS day_of_week, (isodow(day) > 5)::TINYINT AS is_weekend,
    month::TINYINT AS month, quarter(day)::TINYINT AS quarter, year(day)::SMALLINT AS year,
    is_holiday::TINYINT AS is_holiday, coalesce(holiday_name, '') AS holiday_name, 1::BIGINT AS _version
FROM holiday_sales
WHERE day IS NOT NULL
