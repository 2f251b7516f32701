-- Total quantity per (customer, product) over the recommender training lines.
WITH lines AS (
  SELECT value FROM landed_lines
  WHERE starts_with(path, 's3a://shop-landing-zone/Recommendations/Training/')
    AND length(path) > length('s3a://shop-landing-zone/Recommendations/Training/')
    AND NOT regexp_matches(substr(path, length('s3a://shop-landing-zone/Recommendations/Training/') + 1), '(^|/)[._]')
),
parts AS (SELECT string_split(value, '::') AS f FROM lines),
typed AS (
  SELECT
    CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS customer_id,
    CASE WHEN len(f) >= 2 AND regexp_full_match(f[2], '-?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS sku,
    coalesce(CASE WHEN len(f) >= 3 AND regexp_full_match(f[3], '-?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END, 1) AS quantity
  FROM parts WHERE len(f) >= 2
)
SELECT customer_id, sku, CAST(sum(quantity) AS DOUBLE) AS rating FROM typed WHERE customer_id IS NOT NULL AND sku IS NOT NULL GROUP BY customer_id, sku
