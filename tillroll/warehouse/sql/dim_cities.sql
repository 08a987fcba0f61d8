SELECT DISTINCT md5(city) AS city_id, city AS city_name, '' AS timezone, 1::BIGINT AS _version
FROM raw_sales
WHERE city IS NOT NULL
