SELECT batch_no, table_name, rule, count(*) AS failed_rows,
       count(*) FILTER (rule = error_reason) AS sole_failures, table_rejects, table_rows,
       count(*) / table_rows AS failure_rate
FROM (SELECT *, unnest(split(error_reason, ' | ')) AS rule FROM row_verdicts)
JOIN (SELECT batch_no, table_name, count(*) FILTER (error_reason <> '') AS table_rejects,
             count(*) AS table_rows
      FROM row_verdicts GROUP BY ALL) USING (batch_no, table_name)
WHERE rule <> ''
GROUP BY batch_no, table_name, rule, table_rejects, table_rows
