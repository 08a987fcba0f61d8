SELECT branch, city,
    round_even(coalesce(totals, 0) * 100, 0) / 100 AS total_sales,
    round_even(totals / n_totals * 100, 0) / 100 AS avg_transaction,
    transactions,
    round_even(ratings / n_ratings * 100, 0) / 100 AS avg_rating
FROM (
    SELECT branch, city, count(DISTINCT invoice_id) AS transactions,
        sum(total::DECIMAL(38, 8))::VARCHAR::DOUBLE AS totals, count(total) AS n_totals,
        sum(rating::DECIMAL(38, 8))::VARCHAR::DOUBLE AS ratings, count(rating) AS n_ratings
    FROM raw_sales
    WHERE branch IS NOT NULL AND city IS NOT NULL
    GROUP BY ALL
)
