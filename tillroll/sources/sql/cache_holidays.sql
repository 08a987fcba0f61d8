-- uses: answered_holidays
SELECT entry_no, nullif(holiday_name, '') AS holiday_name, holiday_date
FROM answered_holidays
WHERE response_id = (SELECT min(response_id) FROM answers WHERE country = 'XA' AND holiday_year = 2024)
