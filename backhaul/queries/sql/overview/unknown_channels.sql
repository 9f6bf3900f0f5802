SELECT receipt_id, order_reference FROM return_cases WHERE channel = 'unbekannt'
