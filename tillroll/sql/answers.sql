-- The successful answers of the holiday service, with the elements of their holidays array.
SELECT response_id, country, holiday_year, json_extract(document, '$.holidays[*]') AS elements
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM holiday_responses WHERE http_status < 400)
WHERE json_type(document) = 'OBJECT'
