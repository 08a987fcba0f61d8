-- uses: product_figures
SELECT md5(product_line) AS product_id, product_line, price_segment, 1::BIGINT AS _version FROM product_figures
