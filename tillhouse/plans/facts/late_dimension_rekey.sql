SELECT p.batch_no, order_detail_id, dimension, e.business_key, max(v.version) AS version
FROM version_picks p
JOIN (SELECT * FROM key_entries
      QUALIFY batch_no = max(batch_no) OVER (PARTITION BY dimension, source_id)) e
    USING (dimension, source_id)
JOIN dimension_versions v USING (dimension)
WHERE p.batch_no > 0 AND p.version = 0 AND v.business_key = e.business_key
  AND fecha_inicio <= order_date AND order_date < coalesce(fecha_fin, 'infinity')
GROUP BY ALL
