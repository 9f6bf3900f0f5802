SELECT receipt_id, order_name, proposed_refund, refund_options.full_amount, refund_options.maximum
FROM return_cases WHERE proposed_refund <> refund_options.full_amount
