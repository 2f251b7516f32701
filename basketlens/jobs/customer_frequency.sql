-- Valid sale rows per customer.
SELECT customer_id, CAST(count(*) AS DOUBLE) AS frequency
FROM (SELECT * FROM purchases WHERE customer_id IS NOT NULL AND sku IS NOT NULL AND quantity IS NOT NULL AND ts IS NOT NULL AND unit_price IS NOT NULL AND NOT isnan(unit_price)) v GROUP BY customer_id
