-- The five best-selling products of each category.
SELECT product_category_name,
       (row_number() OVER (PARTITION BY product_category_name
                           ORDER BY coalesce(sum(price), 0) DESC, product_id))::INTEGER AS sales_rank,
       product_id, count(*) AS units, coalesce(sum(price), 0)::DECIMAL(20, 2) AS revenue
FROM keyed_order_items JOIN keyed_products USING (product_id)
GROUP BY product_category_name, product_id
QUALIFY sales_rank <= 5
