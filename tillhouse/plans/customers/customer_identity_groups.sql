WITH RECURSIVE spelled AS (
    SELECT customer_id, customer_code,
           [regexp_replace(regexp_replace(regexp_replace(
                translate(lower(part), 'áéíóúüñ', 'aeiouun'), '[\x{0300}-\x{036F}]', '', 'g'),
                '^[[:space:]]+|[[:space:]]+$', '', 'g'), ' +', ' ', 'g')
            FOR part IN [customer_name, city, province] IF part IS NOT NULL] AS person
    FROM typed_customers WHERE error_reason = ''
), links AS (
    SELECT a.customer_id AS a, b.customer_id AS b
    FROM spelled a JOIN spelled b USING (customer_code)
    WHERE regexp_matches(customer_code, '[^[:space:]]')
    UNION SELECT a.customer_id, b.customer_id FROM spelled a JOIN spelled b USING (person)
    WHERE len(person) = 3 AND NOT list_contains(person, '')
), reached AS (
    SELECT customer_id, customer_id AS other FROM spelled
    UNION SELECT customer_id, b FROM reached JOIN links ON a = other
)
SELECT customer_id, min(other) AS group_id, count(DISTINCT other) AS group_size
FROM reached GROUP BY ALL
