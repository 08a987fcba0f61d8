-- uses: sales
SELECT sale_id - 1 AS item_id, invoice_id, ('0x' || md5(product_line)[:15])::BIGINT AS product_id,
    quantity::BIGINT AS quantity, stored_tax AS tax_amount, stored_total AS total, stored_cogs AS cogs,
    stored_margin AS gross_margin_percentage, stored_income AS gross_income
FROM sales
