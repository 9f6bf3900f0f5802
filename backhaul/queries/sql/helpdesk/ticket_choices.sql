-- uses: ticket_candidates
SELECT *, count(ticket_id) OVER (PARTITION BY receipt_id) AS tickets_found,
       CASE WHEN ticket_id IS NULL THEN 'kein_ticket'
            WHEN named AND early THEN 'bestellnummer_im_betreff' WHEN named THEN 'bestellnummer_im_betreff_nach_eingang'
            WHEN early THEN 'aktuellstes_vor_wareneingang' ELSE 'nur_nach_wareneingang' END AS selection_reason
FROM ticket_candidates
QUALIFY row_number() OVER (PARTITION BY receipt_id ORDER BY named DESC, early DESC, updated_at DESC, ticket_id) = 1
