SELECT file_id, record_no,
       try_cast(regexp_extract(cell['customer_id'], $id, 1) AS bigint) AS customer_id,
       cell['customer_code'] AS customer_code, cell['customer_name'] AS customer_name,
       cell['gender'] AS gender, cell['birth_date'] AS birth_date, cell['city'] AS city,
       cell['province'] AS province, cell['region'] AS region,
       cell['customer_type'] AS customer_type, cell['registration_date'] AS registration_date
FROM landed_records WHERE file_name = 'customers.csv'
