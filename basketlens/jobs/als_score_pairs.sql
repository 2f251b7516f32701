-- Factor score of every valid sale whose customer and product have factors.
WITH valid AS (
  SELECT * FROM purchases
  WHERE customer_id IS NOT NULL AND sku IS NOT NULL AND quantity IS NOT NULL
    AND ts IS NOT NULL AND unit_price IS NOT NULL AND NOT isnan(unit_price)
)
SELECT v.customer_id, v.sku, CAST(cf.features[1] AS DOUBLE) * CAST(pf.features[1] AS DOUBLE) + CAST(cf.features[2] AS DOUBLE) * CAST(pf.features[2] AS DOUBLE) + CAST(cf.features[3] AS DOUBLE) * CAST(pf.features[3] AS DOUBLE) + CAST(cf.features[4] AS DOUBLE) * CAST(pf.features[4] AS DOUBLE) + CAST(cf.features[5] AS DOUBLE) * CAST(pf.features[5] AS DOUBLE) + CAST(cf.features[6] AS DOUBLE) * CAST(pf.features[6] AS DOUBLE) + CAST(cf.features[7] AS DOUBLE) * CAST(pf.features[7] AS DOUBLE) + CAST(cf.features[8] AS DOUBLE) * CAST(pf.features[8] AS DOUBLE) + CAST(cf.features[9] AS DOUBLE) * CAST(pf.features[9] AS DOUBLE) + CAST(cf.features[10] AS DOUBLE) * CAST(pf.features[10] AS DOUBLE) AS rating
FROM valid v JOIN customer_factors cf ON cf.customer_id = v.customer_id JOIN product_factors pf ON pf.sku = v.sku
