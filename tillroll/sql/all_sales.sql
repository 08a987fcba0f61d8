-- uses: sales, delivered
-- The raw rows and the delivered ones together.
SELECT * FROM sales UNION ALL BY NAME SELECT *, customer_type || gender AS customer FROM delivered
