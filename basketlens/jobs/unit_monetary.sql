-- Line value of each valid sale.
SELECT customer_id, sku, quantity, unit_price, quantity * unit_price AS unit_monetary
FROM (SELECT * FROM purchases WHERE customer_id IS NOT NULL AND sku IS NOT NULL AND quantity IS NOT NULL AND ts IS NOT NULL AND unit_price IS NOT NULL AND NOT isnan(unit_price)) v
