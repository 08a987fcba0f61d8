SELECT customer_type, gender,
    least(q1, min(total) FILTER (total >= q1 - 1.5 * (q3 - q1) - 1e-9)) AS whisker_low, q1, median, q3,
    greatest(q3, max(total) FILTER (total <= q3 + 1.5 * (q3 - q1) + 1e-9)) AS whisker_high
FROM raw_sales JOIN (
    SELECT customer_type, gender,
        quantile_cont(total, 0.25) AS q1, quantile_cont(total, 0.5) AS median, quantile_cont(total, 0.75) AS q3
    FROM raw_sales
    WHERE total IS NOT NULL
    GROUP BY ALL
) USING (customer_type, gender)
GROUP BY customer_type, gender, q1, median, q3
