-- uses: customer_pairs
SELECT md5(customer) AS customer_id, latest_type AS customer_type, latest_gender AS gender, 1::BIGINT AS _version
FROM customer_pairs
