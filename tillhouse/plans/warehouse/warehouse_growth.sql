WITH applied AS (
    SELECT *, monto_neto - if(action = 'UPDATE',
                              lag(monto_neto) OVER (PARTITION BY match_key ORDER BY batch_no),
                              0) AS net_change
    FROM classified_sales WHERE action <> 'AMBIGUOUS' QUALIFY action <> 'UNCHANGED'
)
SELECT batch_no, calendar_days, customer_versions, product_versions, store_versions, fact_rows,
       tickets, changelog_rows, coalesce(net, 0) AS net_total
FROM load_batches b,
LATERAL (SELECT count(*) AS calendar_days FROM dim_calendar_extended WHERE added_batch <= batch_no),
LATERAL (SELECT count(*) AS customer_versions FROM scd2_customer WHERE opened_batch <= batch_no),
LATERAL (SELECT count(*) AS product_versions FROM scd2_product WHERE opened_batch <= batch_no),
LATERAL (SELECT count(*) AS store_versions FROM scd2_store WHERE opened_batch <= batch_no),
LATERAL (SELECT count(*) AS changelog_rows FROM cdc_changelog c WHERE c.batch_no <= b.batch_no),
LATERAL (SELECT count(*) FILTER (action LIKE 'NEW%') AS fact_rows,
                count(DISTINCT nro_ticket) AS tickets, sum(net_change) AS net
         FROM applied a WHERE a.batch_no <= b.batch_no)
