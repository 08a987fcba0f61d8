-- uses: branch_cities
SELECT ('0x' || md5(branch)[:15])::BIGINT::VARCHAR AS branch_id, branch AS branch_name,
    ('0x' || md5(latest_city)[:15])::BIGINT::VARCHAR AS city_id
FROM branch_cities
