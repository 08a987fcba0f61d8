-- uses: holiday_sales
SELECT src_seq, is_holiday, holiday_name FROM holiday_sales
