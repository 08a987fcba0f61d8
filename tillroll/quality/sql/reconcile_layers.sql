-- uses: sales
SELECT product_line, count(*) AS raw_rows, count(*) AS item_rows, count(*) AS fact_rows,
    coalesce(sum(total::VARCHAR::DECIMAL(28, 8)), 0)::DECIMAL(28, 8) AS raw_total,
    coalesce(sum(stored_total), 0)::DECIMAL(20, 2) AS item_total,
    item_total AS fact_total,
    (raw_total - fact_total)::DECIMAL(28, 8) AS lost
FROM sales
GROUP BY product_line
