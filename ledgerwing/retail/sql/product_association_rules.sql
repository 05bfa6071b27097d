SELECT pair.a AS antecedent, pair.b AS consequent, pair.n_orders,
       pair.n_orders / x.n_orders AS confidence,
       pair.n_orders / x.n_orders * (SELECT count(DISTINCT order_id) FROM basket_items) / y.n_orders
           AS lift
FROM shared_orders pair
JOIN shared_orders x ON x.a = pair.a AND x.b = pair.a
JOIN shared_orders y ON y.a = pair.b AND y.b = pair.b
WHERE pair.a <> pair.b AND pair.n_orders >= 5
