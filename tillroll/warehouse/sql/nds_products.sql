-- uses: product_figures
SELECT ('0x' || md5(product_line)[:15])::BIGINT AS product_id, product_id::VARCHAR AS product_line_id,
    mean_price AS unit_price
FROM product_figures
