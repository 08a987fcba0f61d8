SELECT metric, value
FROM (
    SELECT coalesce(sum(total), 0) AS "Total Sales",
        count(DISTINCT invoice_id)::DOUBLE AS "Number of Invoices",
        avg(rating) AS "Average Rating",
        avg(total) AS "Average Transaction Value",
        coalesce(sum(quantity), 0)::DOUBLE AS "Total Quantity Sold"
    FROM raw_sales
) UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(*)))
