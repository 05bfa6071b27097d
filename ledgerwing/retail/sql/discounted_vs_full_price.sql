SELECT if(discount > 0, 'YES', 'NO') AS promotion,
       sum(quantity)::BIGINT AS tot_q,
       sum(unit_price) AS tot_px,
       sum(quantity * unit_price::DECIMAL(24, 2)) AS total_revenue
FROM order_items
GROUP BY ALL
