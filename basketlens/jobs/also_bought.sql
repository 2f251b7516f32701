-- Every product's ten others with the largest share of common buyers.
WITH bought AS (
    SELECT DISTINCT customer_id, sku FROM purchases
    WHERE customer_id IS NOT NULL AND sku IS NOT NULL AND quantity > 0 AND ts IS NOT NULL AND unit_price IS NOT NULL AND NOT isnan(unit_price)
), buyers AS (
    SELECT sku, count(*) AS n FROM bought GROUP BY sku
), pairs AS (
    SELECT a.sku, b.sku AS other_sku, count(*) AS both_bought
    FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.sku <> b.sku GROUP BY a.sku, b.sku
), scored AS (
    SELECT p.sku, p.other_sku, both_bought, both_bought::DOUBLE / (x.n + y.n - both_bought) AS similarity
    FROM pairs p JOIN buyers x ON x.sku = p.sku JOIN buyers y ON y.sku = p.other_sku
)
SELECT sku, row_number() OVER (PARTITION BY sku ORDER BY similarity DESC, other_sku)::INTEGER AS rank, other_sku, both_bought AS "both", similarity
FROM scored QUALIFY rank <= 10
