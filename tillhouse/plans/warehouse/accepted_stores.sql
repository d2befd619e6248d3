SELECT * FROM clean_stores WHERE length(city) <= 100 AND length(province) <= 50
