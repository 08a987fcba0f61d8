-- uses: answered_holidays
SELECT * FROM answered_holidays
