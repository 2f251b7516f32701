-- Customers of the loyal, infrequent and small-basket segments.
WITH valid AS (
  SELECT * FROM purchases
  WHERE customer_id IS NOT NULL AND sku IS NOT NULL AND quantity IS NOT NULL
    AND ts IS NOT NULL AND unit_price IS NOT NULL AND NOT isnan(unit_price)
),
rfm AS (
  SELECT customer_id,
    CAST(trunc((epoch_us(TIMESTAMPTZ '2021-01-01 00:00:00+00') - epoch_us(max(ts))) / 86400000000.0) AS DOUBLE) AS recency,
    CAST(count(*) AS DOUBLE) AS frequency,
    CAST(sum(CAST(quantity AS DECIMAL(10,0)) * CAST(unit_price AS DECIMAL(26,12))) AS DOUBLE) AS monetary
  FROM valid GROUP BY customer_id
),
model AS (SELECT cluster, center, mean, std FROM segment_model),
scored AS (
  SELECT s.customer_id, s.recency, s.frequency, s.monetary, m.cluster,
    ((((s.recency - m.mean[1]) / m.std[1]) - m.center[1]) * (((s.recency - m.mean[1]) / m.std[1]) - m.center[1])
     + (((s.frequency - m.mean[2]) / m.std[2]) - m.center[2]) * (((s.frequency - m.mean[2]) / m.std[2]) - m.center[2]))
     + (((s.monetary - m.mean[3]) / m.std[3]) - m.center[3]) * (((s.monetary - m.mean[3]) / m.std[3]) - m.center[3]) AS sq
  FROM rfm s CROSS JOIN model m
),
nearest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY sq, cluster) AS rn FROM scored
  ) WHERE rn = 1
),
prof AS (
  SELECT cluster, avg(frequency) AS mf, avg(monetary) / avg(frequency) AS basket FROM nearest GROUP BY cluster
),
flags AS (
  SELECT 'loyal' AS audience, cluster FROM (SELECT cluster, row_number() OVER (ORDER BY mf DESC, cluster) AS r FROM prof) WHERE r = 1
  UNION ALL
  SELECT 'infrequent', cluster FROM (SELECT cluster, row_number() OVER (ORDER BY mf ASC, cluster) AS r FROM prof) WHERE r = 1
  UNION ALL
  SELECT 'small_basket', cluster FROM (SELECT cluster, row_number() OVER (ORDER BY basket ASC, cluster) AS r FROM prof) WHERE r = 1
)
SELECT f.audience, n.customer_id, n.cluster FROM nearest n JOIN flags f ON f.cluster = n.cluster
