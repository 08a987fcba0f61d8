-- uses: branch_cities
SELECT md5(branch) AS branch_id, branch AS branch_name, md5(latest_city) AS city_id, latest_city AS city_name,
    '' AS region, 1::BIGINT AS _version
FROM branch_cities
