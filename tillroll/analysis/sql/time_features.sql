-- uses: sales
SELECT src_seq, day AS sale_date, month, day_of_week, hour FROM sales
