WITH sales AS (
    SELECT customer_id, date_trunc('month', ts)::DATE AS month,
           CAST(quantity AS DECIMAL(10,0)) * CAST(unit_price AS DECIMAL(26,12)) AS value
    FROM purchases
    WHERE customer_id IS NOT NULL AND sku IS NOT NULL AND quantity IS NOT NULL AND ts IS NOT NULL
      AND unit_price IS NOT NULL AND NOT isnan(unit_price)
), firsts AS (
    SELECT customer_id, min(month) AS cohort FROM sales GROUP BY customer_id
), sizes AS (
    SELECT cohort, count(*) AS members FROM firsts GROUP BY cohort
)
SELECT cohort, CAST(datediff('month', cohort, month) AS INTEGER) AS months_later,
       count(DISTINCT customer_id) AS customers,
       count(DISTINCT customer_id) / any_value(members) AS retention,
       CAST(sum(value) AS DOUBLE) AS revenue
FROM sales JOIN firsts USING (customer_id) JOIN sizes USING (cohort)
GROUP BY cohort, month
