-- uses: customer_pairs
SELECT ('0x' || md5(customer)[:15])::BIGINT AS customer_id,
    ('0x' || md5(latest_type)[:15])::BIGINT::VARCHAR AS customer_type_id,
    ('0x' || md5(latest_gender)[:15])::BIGINT::VARCHAR AS gender_id
FROM customer_pairs
