-- Churn labels with RFM features from sales before the cutoff.
WITH valid AS (
  SELECT * FROM purchases
  WHERE customer_id IS NOT NULL AND sku IS NOT NULL AND quantity IS NOT NULL
    AND ts IS NOT NULL AND unit_price IS NOT NULL AND NOT isnan(unit_price)
)
SELECT customer_id,
  CAST(trunc((epoch_us(TIMESTAMPTZ '2020-07-01 00:00:00+00') - epoch_us(max(ts) FILTER (WHERE ts < TIMESTAMPTZ '2020-07-01 00:00:00+00'))) / 86400000000.0) AS DOUBLE) AS recency,
  CAST(count(*) FILTER (WHERE ts < TIMESTAMPTZ '2020-07-01 00:00:00+00') AS DOUBLE) AS frequency,
  CAST(sum(CAST(quantity AS DECIMAL(10,0)) * CAST(unit_price AS DECIMAL(26,12))) FILTER (WHERE ts < TIMESTAMPTZ '2020-07-01 00:00:00+00') AS DOUBLE) AS monetary,
  CASE WHEN count(*) FILTER (WHERE ts >= TIMESTAMPTZ '2020-07-01 00:00:00+00' AND ts < TIMESTAMPTZ '2020-12-28 00:00:00+00') = 0 THEN 1 ELSE 0 END AS label
FROM valid GROUP BY customer_id
HAVING count(*) FILTER (WHERE ts < TIMESTAMPTZ '2020-07-01 00:00:00+00') > 0
