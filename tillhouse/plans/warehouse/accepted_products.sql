SELECT * FROM clean_products
WHERE length(sku) <= 8 AND length(product_name) <= 150 AND length(brand) <= 100
  AND length(if(batch_no = 0, category_name,
                regexp_replace(category_name, '^[[:space:]]+|[[:space:]]+$', '', 'g'))) <= 100
