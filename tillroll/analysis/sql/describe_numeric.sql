-- The row of nulls keeps every column in the result when the table is empty.
SELECT column_name, count(x) AS n_values, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
    quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max_value
FROM (SELECT * FROM raw_sales UNION ALL BY NAME SELECT NULL AS src_seq) UNPIVOT INCLUDE NULLS (
    x FOR column_name IN (unit_price, quantity, tax_5percent, total, cogs, gross_margin_percent, gross_income, rating)
)
GROUP BY column_name
