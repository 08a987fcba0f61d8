SELECT *
FROM (
    SELECT src_seq, 'tax_5percent' AS column_name, tax_5percent AS stated, unit_price * quantity * 0.05 AS expected
    FROM raw_sales
    UNION ALL SELECT src_seq, 'total', total, unit_price * quantity * 1.05 FROM raw_sales
)
WHERE abs(stated - expected) > 0.0051
