-- uses: current_branches
SELECT CASE grouping(region, city_name, branch_id)
        WHEN 0 THEN 'branch' WHEN 1 THEN 'city' WHEN 3 THEN 'region' ELSE 'chain' END AS grain,
    year(date_id)::INT AS sale_year, region, city_name, branch_id,
    count(*) AS n_facts, count(DISTINCT invoice_id) AS transactions,
    coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS total_amount,
    coalesce(sum(gross_income), 0)::DECIMAL(20, 2) AS gross_income
FROM stored_facts LEFT JOIN current_branches USING (branch_id)
WHERE date_id IS NOT NULL
GROUP BY sale_year, ROLLUP (region, city_name, branch_id)
