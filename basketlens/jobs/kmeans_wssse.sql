-- Sum of squared distances of the kept customers to their nearest saved centre.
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
long AS (
  SELECT 'recency' AS metric, recency AS value FROM rfm
  UNION ALL SELECT 'frequency', frequency FROM rfm
  UNION ALL SELECT 'monetary', monetary FROM rfm
),
ps AS (SELECT CAST(p AS DOUBLE) AS p FROM (VALUES (5), (95)) t(p)),
ranked AS (
  SELECT metric, value,
    row_number() OVER (PARTITION BY metric ORDER BY value) AS i,
    count(*) OVER (PARTITION BY metric) AS c
  FROM long
),
sizes AS (SELECT DISTINCT metric, c FROM ranked),
wanted AS (
  SELECT s.metric, s.c, ps.p,
    (ps.p / 100.0) * (s.c + 1) AS n,
    CAST(floor((ps.p / 100.0) * (s.c + 1)) AS BIGINT) AS k
  FROM sizes s CROSS JOIN ps
),
pct AS (
  SELECT w.metric, w.p,
    CASE
      WHEN w.c = 1 OR w.k <= 0 THEN lo1.value
      WHEN w.k >= w.c THEN loc.value
      ELSE lok.value + (w.n - w.k) * (hik.value - lok.value)
    END AS value
  FROM wanted w
  JOIN ranked lo1 ON lo1.metric = w.metric AND lo1.i = 1
  JOIN ranked loc ON loc.metric = w.metric AND loc.i = w.c
  LEFT JOIN ranked lok ON lok.metric = w.metric AND lok.i = w.k
  LEFT JOIN ranked hik ON hik.metric = w.metric AND hik.i = w.k + 1
),
bounds AS (
  SELECT metric, max(CASE WHEN p = 5 THEN value END) AS p5, max(CASE WHEN p = 95 THEN value END) AS p95
  FROM pct GROUP BY metric
),
b AS (
  SELECT
    max(CASE WHEN metric = 'recency' THEN p5 END) AS r5, max(CASE WHEN metric = 'recency' THEN p95 END) AS r95,
    max(CASE WHEN metric = 'frequency' THEN p5 END) AS f5, max(CASE WHEN metric = 'frequency' THEN p95 END) AS f95,
    max(CASE WHEN metric = 'monetary' THEN p5 END) AS m5, max(CASE WHEN metric = 'monetary' THEN p95 END) AS m95
  FROM bounds
),
kept AS (
  SELECT rfm.* FROM rfm, b
  WHERE rfm.recency > b.r5 AND rfm.recency < b.r95
    AND rfm.frequency > b.f5 AND rfm.frequency < b.f95
    AND rfm.monetary > b.m5 AND rfm.monetary < b.m95
),
model AS (SELECT cluster, center, mean, std FROM segment_model),
scored AS (
  SELECT s.customer_id, m.cluster,
    ((((s.recency - m.mean[1]) / m.std[1]) - m.center[1]) * (((s.recency - m.mean[1]) / m.std[1]) - m.center[1])
     + (((s.frequency - m.mean[2]) / m.std[2]) - m.center[2]) * (((s.frequency - m.mean[2]) / m.std[2]) - m.center[2]))
     + (((s.monetary - m.mean[3]) / m.std[3]) - m.center[3]) * (((s.monetary - m.mean[3]) / m.std[3]) - m.center[3]) AS sq
  FROM kept s CROSS JOIN model m
),
nearest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY sq, cluster) AS rn FROM scored
  ) WHERE rn = 1
)
SELECT count(*) AS customers, coalesce(sum(sq), 0.0) AS wssse FROM nearest
