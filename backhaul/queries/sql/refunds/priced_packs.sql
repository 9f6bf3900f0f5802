-- Each figure is a fraction [n, d] of whole numbers, rounded half to even.
-- uses: refundable_lines, needed_quotes, quote_outcomes
WITH packs AS (
    SELECT l.*, coalesce(amount, 0) AS pack_amount, (pack_amount * 100)::HUGEINT AS quoted_cents,
           nullif((line_value * 100)::HUGEINT, 0) * sign(ordered_quantity) AS line_cents,
           nullif(abs(ordered_quantity), 0) AS ordered
    FROM needed_quotes JOIN quote_outcomes USING (channel, order_gid, request_key) JOIN refundable_lines l
        USING (receipt_id)
    WHERE request_kind = 'pack' AND outcome = 'quoted' AND kind = 'betrag'
), divided AS (
    SELECT *, [sign(f[1]) * (abs(f[1]) // f[2] + (2 * (abs(f[1]) % f[2]) + (abs(f[1]) // f[2]) % 2 > f[2])::INT)
               FOR f IN [[line_cents, ordered], [units * 10000, units_per_pack],
                   [quoted_cents * units, units_per_pack]]] AS n
    FROM packs
)
SELECT receipt_id, previous_refund, line_sku, units, units_per_pack, pack_amount,
       (n[1] * 0.01)::DECIMAL(18, 2) AS expected_pack_value,
       coalesce((quoted_cents + 1) * ordered < line_cents, false) AS refunded_before,
       (n[2] * 0.0001)::DECIMAL(18, 4) AS pack_share, if(refunded_before, NULL, n[3] * 0.01)::DECIMAL(18, 2) AS amount
FROM divided
