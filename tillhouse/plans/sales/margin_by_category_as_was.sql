SELECT month_start, categoria_nombre, count(*) AS line_count, sum(net) AS net_amount,
       sum(line_cost) AS cost_amount, sum(net - line_cost) AS margin,
       sum(net - line_cost)::double / nullif(sum(net), 0)::double AS margin_rate,
       count(*) FILTER (line_cost > net) AS loss_lines
FROM (SELECT month_start, categoria_nombre, net_amount AS net,
             round(quantity::decimal(20,2) * costo_unidad, 2) AS line_cost
      FROM current_lines JOIN scd2_product ON sku = id_producto_bk AND version > 0
      WHERE fecha_inicio <= order_date AND order_date < coalesce(fecha_fin, 'infinity'))
GROUP BY ALL
