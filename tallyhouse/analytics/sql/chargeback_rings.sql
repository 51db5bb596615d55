-- uses: fct_invoices
WITH RECURSIVE links AS (
    SELECT smb_id, payer_id, invoice_amount
    FROM fct_invoices
    WHERE was_chargebacked AND smb_id NOTNULL AND payer_id NOTNULL
),
reached(ring_id, smb_id) AS (
    SELECT smb_id, smb_id FROM links
    UNION
    SELECT ring_id, other.smb_id
    FROM reached
    JOIN links AS own USING (smb_id)
    JOIN links AS other ON other.payer_id = own.payer_id
    WHERE other.smb_id > ring_id
),
ringed AS (
    FROM links
    JOIN (SELECT smb_id, min(ring_id) AS ring_id FROM reached GROUP BY smb_id) USING (smb_id)
),
rings AS (
    SELECT
        ring_id,
        count(DISTINCT smb_id) AS ring_smbs,
        count(DISTINCT payer_id) AS ring_payers,
        count(*) AS ring_invoices,
        ifnull(sum(invoice_amount), 0)::DECIMAL(22, 2) AS ring_amount
    FROM ringed
    GROUP BY ring_id
)
FROM (
    SELECT 'smb' AS member_type, smb_id AS member_id, ring_id FROM ringed
    UNION
    SELECT 'payer', payer_id, ring_id FROM ringed
)
JOIN rings USING (ring_id)
