-- uses: holiday_sales, product_figures, branch_cities, customer_pairs
SELECT sale_id, invoice_id, date_id, branch AS branch_name, latest_city AS city_name, latest_type AS customer_type,
    latest_gender AS gender, product_line, price_segment, payment AS payment_type,
    isodow(day)::TINYINT AS day_of_week, is_holiday::TINYINT AS is_holiday, quantity, total_amount
FROM stored_facts
LEFT JOIN branch_cities ON branch_id = md5(branch)
LEFT JOIN customer_pairs ON customer_id = md5(customer)
LEFT JOIN product_figures ON product_id = md5(product_line)
LEFT JOIN (SELECT DISTINCT payment FROM raw_sales) ON payment_id = md5(payment)
LEFT JOIN (SELECT DISTINCT day, is_holiday FROM holiday_sales) ON date_id = day
