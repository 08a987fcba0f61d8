-- uses: banded_sales
SELECT src_seq, unit_price, price_band FROM banded_sales
