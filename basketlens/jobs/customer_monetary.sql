-- Exact spend per customer, rounded once to double.
SELECT customer_id, CAST(sum(CAST(quantity AS DECIMAL(10,0)) * CAST(unit_price AS DECIMAL(26,12))) AS DOUBLE) AS monetary
FROM (SELECT * FROM purchases WHERE customer_id IS NOT NULL AND sku IS NOT NULL AND quantity IS NOT NULL AND ts IS NOT NULL AND unit_price IS NOT NULL AND NOT isnan(unit_price)) v GROUP BY customer_id
