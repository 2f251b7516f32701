-- Churn share per segment of the customers seen before the cutoff.
WITH labels AS (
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
),
model AS (SELECT cluster, center, mean, std FROM segment_model),
scored AS (
  SELECT s.customer_id, s.label, m.cluster,
    ((((s.recency - m.mean[1]) / m.std[1]) - m.center[1]) * (((s.recency - m.mean[1]) / m.std[1]) - m.center[1])
     + (((s.frequency - m.mean[2]) / m.std[2]) - m.center[2]) * (((s.frequency - m.mean[2]) / m.std[2]) - m.center[2]))
     + (((s.monetary - m.mean[3]) / m.std[3]) - m.center[3]) * (((s.monetary - m.mean[3]) / m.std[3]) - m.center[3]) AS sq
  FROM labels s CROSS JOIN model m
),
nearest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY sq, cluster) AS rn FROM scored
  ) WHERE rn = 1
)
SELECT cluster, count(*) AS customers, CAST(sum(label) AS BIGINT) AS churned, sum(label) / count(*) AS churn_rate
FROM nearest GROUP BY cluster
