SELECT * FROM clean_customers
WHERE length(customer_code) <= 10 AND length(customer_type) <= 50
  AND length(coalesce(city, '')) <= 100 AND length(coalesce(province, '')) <= 100
