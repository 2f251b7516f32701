-- The ten best products of every customer with factors.
WITH s AS (
  SELECT cf.customer_id, pf.sku, CAST(cf.features[1] AS DOUBLE) * CAST(pf.features[1] AS DOUBLE) + CAST(cf.features[2] AS DOUBLE) * CAST(pf.features[2] AS DOUBLE) + CAST(cf.features[3] AS DOUBLE) * CAST(pf.features[3] AS DOUBLE) + CAST(cf.features[4] AS DOUBLE) * CAST(pf.features[4] AS DOUBLE) + CAST(cf.features[5] AS DOUBLE) * CAST(pf.features[5] AS DOUBLE) + CAST(cf.features[6] AS DOUBLE) * CAST(pf.features[6] AS DOUBLE) + CAST(cf.features[7] AS DOUBLE) * CAST(pf.features[7] AS DOUBLE) + CAST(cf.features[8] AS DOUBLE) * CAST(pf.features[8] AS DOUBLE) + CAST(cf.features[9] AS DOUBLE) * CAST(pf.features[9] AS DOUBLE) + CAST(cf.features[10] AS DOUBLE) * CAST(pf.features[10] AS DOUBLE) AS score FROM customer_factors cf CROSS JOIN product_factors pf
)
SELECT customer_id, CAST(rank AS INTEGER) AS rank, sku, score FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, sku) AS rank FROM s
) WHERE rank <= 10
