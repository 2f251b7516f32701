-- Literal profile: signed recency of the oldest sale, prices truncated to whole units.
SELECT customer_id,
  CAST(trunc((epoch_us(min(ts)) - epoch_us(TIMESTAMPTZ '2021-01-01 00:00:00+00')) / 86400000000.0) AS DOUBLE) AS recency,
  CAST(count(*) AS DOUBLE) AS frequency,
  CAST(sum(CAST(quantity AS BIGINT) * CAST(trunc(unit_price) AS BIGINT)) AS DOUBLE) AS monetary
FROM (SELECT * FROM purchases WHERE customer_id IS NOT NULL AND sku IS NOT NULL AND quantity IS NOT NULL AND ts IS NOT NULL AND unit_price IS NOT NULL AND NOT isnan(unit_price)) v GROUP BY customer_id
