SELECT *, '#' || split_part(order_reference, '_', 1) AS requested_name
FROM return_cases WHERE channel IN ('shop_a', 'shop_b') AND order_reference IS NOT NULL
