-- Exact type-6 percentiles of quantity and unit price over valid sales.
WITH valid AS (
  SELECT * FROM purchases
  WHERE customer_id IS NOT NULL AND sku IS NOT NULL AND quantity IS NOT NULL
    AND ts IS NOT NULL AND unit_price IS NOT NULL AND NOT isnan(unit_price)
),
long AS (
  SELECT 'quantity' AS metric, CAST(quantity AS DOUBLE) AS value FROM valid
  UNION ALL SELECT 'unit_price', unit_price FROM valid
),
ps AS (SELECT CAST(p AS DOUBLE) AS p FROM (VALUES (5), (50), (95)) t(p)),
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
)
SELECT metric, p, value FROM pct
