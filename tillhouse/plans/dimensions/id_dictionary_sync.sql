SELECT if(dimension = 'customer', 'dict_clientes', 'dict_productos') AS dictionary,
       source_id, business_key, batch_no
FROM key_entries WHERE dimension <> 'store'
QUALIFY batch_no = max(batch_no) OVER (PARTITION BY dimension, source_id)
