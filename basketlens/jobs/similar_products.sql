-- Every product's ten nearest others by the cosine of their factors.
WITH unit AS (
    SELECT sku, list_transform(features, lambda x: x::DOUBLE / sqrt(list_dot_product(features::DOUBLE[], features::DOUBLE[]))) AS f
    FROM product_factors WHERE list_dot_product(features::DOUBLE[], features::DOUBLE[]) > 0
), pairs AS (
    SELECT a.sku, b.sku AS similar_sku, list_dot_product(a.f, b.f) AS similarity FROM unit a JOIN unit b ON a.sku <> b.sku
)
SELECT sku, row_number() OVER (PARTITION BY sku ORDER BY similarity DESC, similar_sku)::INTEGER AS rank, similar_sku, similarity
FROM pairs QUALIFY rank <= 10
