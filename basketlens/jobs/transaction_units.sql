-- Each valid sale as (customer, time, unit recency, unit monetary).
SELECT customer_id, ts, CAST(trunc((epoch_us(TIMESTAMPTZ '2021-01-01 00:00:00+00') - epoch_us(ts)) / 86400000000.0) AS DOUBLE) AS unit_recency, quantity * unit_price AS unit_monetary
FROM (SELECT * FROM purchases WHERE customer_id IS NOT NULL AND sku IS NOT NULL AND quantity IS NOT NULL AND ts IS NOT NULL AND unit_price IS NOT NULL AND NOT isnan(unit_price)) v
