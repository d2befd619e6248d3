SELECT batch_no, dimension,
       if(source_id IS NULL, 'NULL_ID', if(business_key IS NULL, 'NO_KEY', 'NO_VERSION')) AS cause,
       count(*) AS line_count, count(DISTINCT source_id) AS source_ids,
       sum(net_amount) AS net_total, count(*) / max(batch_lines) AS share
FROM (SELECT *, count(*) OVER (PARTITION BY batch_no, dimension) AS batch_lines FROM version_picks)
WHERE batch_no > 0 AND version = 0 GROUP BY ALL
