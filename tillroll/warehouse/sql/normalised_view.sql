-- uses: product_figures, branch_cities, customer_pairs
SELECT item.sale_id - 1 AS item_id, item.invoice_id, head.branch, latest_city AS city, latest_type AS customer_type,
    latest_gender AS gender, item.product_line, head.payment, head.day AS date, head.stored_rating AS rating,
    mean_price AS unit_price, item.quantity::BIGINT AS quantity, item.stored_total AS total
FROM sales AS item
LEFT JOIN (
    SELECT * FROM sales
    QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY day DESC NULLS LAST, src_seq DESC) = 1
) AS head ON head.invoice_id = item.invoice_id
LEFT JOIN branch_cities ON branch_cities.branch = head.branch
LEFT JOIN customer_pairs ON customer_pairs.customer = head.customer
LEFT JOIN product_figures ON product_figures.product_line = item.product_line
