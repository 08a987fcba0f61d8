-- uses: holiday_sales
SELECT row_number() OVER (ORDER BY round(avg(total), 6) DESC NULLS LAST, holiday_name)::INT AS place, holiday_name,
    avg(total) AS avg_total, avg(quantity) AS avg_quantity, avg(rating) AS avg_rating
FROM holiday_sales
WHERE holiday_name IS NOT NULL
GROUP BY holiday_name
