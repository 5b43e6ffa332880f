, basket_products AS (SELECT DISTINCT f.order_id, p.product_id FROM fct_sales f JOIN dim_product p ON p.product_surr_id = f.product_surr_id),
product_baskets AS (SELECT product_id, count(*) AS baskets FROM basket_products GROUP BY product_id),
shared_baskets AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets_both
  FROM basket_products a JOIN basket_products b ON a.order_id = b.order_id AND a.product_id < b.product_id
  GROUP BY a.product_id, b.product_id)
SELECT s.product_a, s.product_b, s.baskets_both, a.baskets AS baskets_a, b.baskets AS baskets_b,
       CAST(s.baskets_both AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM basket_products)
         / (CAST(a.baskets AS DOUBLE) * b.baskets) AS lift
FROM shared_baskets s JOIN product_baskets a ON a.product_id = s.product_a JOIN product_baskets b ON b.product_id = s.product_b
