-- uses: answers
-- One row per element of a successful answer.
SELECT response_id, entry_no::INT AS entry_no, country, holiday_year, element ->> '$.name' AS holiday_name,
    CASE WHEN regexp_full_match(element ->> '$.date', '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND (element ->> '$.date') >= '0001'
        THEN try_cast(element ->> '$.date' AS DATE) END AS holiday_date
FROM (SELECT *, unnest(elements) AS element, generate_subscripts(elements, 1) AS entry_no FROM answers)
