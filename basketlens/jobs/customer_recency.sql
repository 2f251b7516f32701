-- Days since the latest valid sale per customer.
SELECT customer_id, CAST(trunc((epoch_us(TIMESTAMPTZ '2021-01-01 00:00:00+00') - epoch_us(max(ts))) / 86400000000.0) AS DOUBLE) AS recency
FROM (SELECT * FROM purchases WHERE customer_id IS NOT NULL AND sku IS NOT NULL AND quantity IS NOT NULL AND ts IS NOT NULL AND unit_price IS NOT NULL AND NOT isnan(unit_price)) v GROUP BY customer_id
