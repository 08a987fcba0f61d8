SELECT DISTINCT md5(payment) AS payment_id, payment AS payment_type, 1::BIGINT AS _version
FROM raw_sales
WHERE payment IS NOT NULL
