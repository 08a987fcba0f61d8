-- uses: holiday_sales
SELECT is_holiday,
    least(q1, min(total) FILTER (total >= q1 - 1.5 * (q3 - q1) - 1e-9)) AS whisker_low, q1, median, q3,
    greatest(q3, max(total) FILTER (total <= q3 + 1.5 * (q3 - q1) + 1e-9)) AS whisker_high
FROM holiday_sales JOIN (
    SELECT is_holiday,
        quantile_cont(total, 0.25) AS q1, quantile_cont(total, 0.5) AS median, quantile_cont(total, 0.75) AS q3
    FROM holiday_sales
    WHERE total IS NOT NULL
    GROUP BY ALL
) USING (is_holiday)
GROUP BY is_holiday, q1, median, q3
