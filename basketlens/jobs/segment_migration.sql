-- Customers per (segment at 2020-07-01, segment at 2021-01-01).
WITH valid AS (
  SELECT * FROM purchases
  WHERE customer_id IS NOT NULL AND sku IS NOT NULL AND quantity IS NOT NULL
    AND ts IS NOT NULL AND unit_price IS NOT NULL AND NOT isnan(unit_price)
),
st AS (
  SELECT customer_id,
    max(ts) FILTER (WHERE ts < TIMESTAMPTZ '2020-07-01 00:00:00+00') AS last_a,
    count(*) FILTER (WHERE ts < TIMESTAMPTZ '2020-07-01 00:00:00+00') AS n_a,
    sum(CAST(quantity AS DECIMAL(10,0)) * CAST(unit_price AS DECIMAL(26,12))) FILTER (WHERE ts < TIMESTAMPTZ '2020-07-01 00:00:00+00') AS m_a,
    max(ts) AS last_b, count(*) AS n_b,
    sum(CAST(quantity AS DECIMAL(10,0)) * CAST(unit_price AS DECIMAL(26,12))) AS m_b
  FROM valid WHERE ts < TIMESTAMPTZ '2021-01-01 00:00:00+00' GROUP BY customer_id
),
a AS (
  SELECT customer_id,
    CAST(trunc((epoch_us(TIMESTAMPTZ '2020-07-01 00:00:00+00') - epoch_us(last_a)) / 86400000000.0) AS DOUBLE) AS recency,
    CAST(n_a AS DOUBLE) AS frequency, CAST(m_a AS DOUBLE) AS monetary
  FROM st WHERE n_a > 0
),
bb AS (
  SELECT customer_id,
    CAST(trunc((epoch_us(TIMESTAMPTZ '2021-01-01 00:00:00+00') - epoch_us(last_b)) / 86400000000.0) AS DOUBLE) AS recency,
    CAST(n_b AS DOUBLE) AS frequency, CAST(m_b AS DOUBLE) AS monetary
  FROM st
),
model AS (SELECT cluster, center, mean, std FROM segment_model),
scored_a AS (
  SELECT s.customer_id, m.cluster,
    ((((s.recency - m.mean[1]) / m.std[1]) - m.center[1]) * (((s.recency - m.mean[1]) / m.std[1]) - m.center[1])
     + (((s.frequency - m.mean[2]) / m.std[2]) - m.center[2]) * (((s.frequency - m.mean[2]) / m.std[2]) - m.center[2]))
     + (((s.monetary - m.mean[3]) / m.std[3]) - m.center[3]) * (((s.monetary - m.mean[3]) / m.std[3]) - m.center[3]) AS sq
  FROM a s CROSS JOIN model m
),
near_a AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY sq, cluster) AS rn FROM scored_a
  ) WHERE rn = 1
),
scored_b AS (
  SELECT s.customer_id, m.cluster,
    ((((s.recency - m.mean[1]) / m.std[1]) - m.center[1]) * (((s.recency - m.mean[1]) / m.std[1]) - m.center[1])
     + (((s.frequency - m.mean[2]) / m.std[2]) - m.center[2]) * (((s.frequency - m.mean[2]) / m.std[2]) - m.center[2]))
     + (((s.monetary - m.mean[3]) / m.std[3]) - m.center[3]) * (((s.monetary - m.mean[3]) / m.std[3]) - m.center[3]) AS sq
  FROM bb s CROSS JOIN model m
),
near_b AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY sq, cluster) AS rn FROM scored_b
  ) WHERE rn = 1
)
SELECT a.cluster AS from_cluster, b.cluster AS to_cluster, count(*) AS customers
FROM near_b b LEFT JOIN near_a a ON a.customer_id = b.customer_id
GROUP BY a.cluster, b.cluster
