-- Coverage, RMSE and MAE of factor scores on sales since 2020-07-01.
WITH valid AS (
  SELECT * FROM purchases
  WHERE customer_id IS NOT NULL AND sku IS NOT NULL AND quantity IS NOT NULL
    AND ts IS NOT NULL AND unit_price IS NOT NULL AND NOT isnan(unit_price)
),
hold AS (
  SELECT customer_id, sku, CAST(sum(quantity) AS DOUBLE) AS rating FROM valid
  WHERE ts >= TIMESTAMPTZ '2020-07-01 00:00:00+00' GROUP BY customer_id, sku
),
j AS (
  SELECT h.rating, CASE WHEN cf.customer_id IS NOT NULL AND pf.sku IS NOT NULL THEN CAST(cf.features[1] AS DOUBLE) * CAST(pf.features[1] AS DOUBLE) + CAST(cf.features[2] AS DOUBLE) * CAST(pf.features[2] AS DOUBLE) + CAST(cf.features[3] AS DOUBLE) * CAST(pf.features[3] AS DOUBLE) + CAST(cf.features[4] AS DOUBLE) * CAST(pf.features[4] AS DOUBLE) + CAST(cf.features[5] AS DOUBLE) * CAST(pf.features[5] AS DOUBLE) + CAST(cf.features[6] AS DOUBLE) * CAST(pf.features[6] AS DOUBLE) + CAST(cf.features[7] AS DOUBLE) * CAST(pf.features[7] AS DOUBLE) + CAST(cf.features[8] AS DOUBLE) * CAST(pf.features[8] AS DOUBLE) + CAST(cf.features[9] AS DOUBLE) * CAST(pf.features[9] AS DOUBLE) + CAST(cf.features[10] AS DOUBLE) * CAST(pf.features[10] AS DOUBLE) END AS score
  FROM hold h LEFT JOIN customer_factors cf ON cf.customer_id = h.customer_id LEFT JOIN product_factors pf ON pf.sku = h.sku
)
SELECT count(*) AS pairs, count(score) AS scored_pairs, count(score) / count(*) AS coverage,
  sqrt(avg((score - rating) * (score - rating))) AS rmse, avg(abs(score - rating)) AS mae
FROM j
