-- uses: fct_payment_lifecycle
WITH captures AS (
    SELECT
        virtual_card_id,
        invoice_id,
        date_trunc('month', event_ts)::DATE AS capture_month,
        ifnull(interchange_fee, 0) AS fee,
        row_number() OVER (
            PARTITION BY virtual_card_id ORDER BY interchange_fee DESC NULLS LAST, event_id
        ) AS place
    FROM raw_payment_events
    WHERE lower(event_type) = 'captured'
),
smbs AS (
    SELECT smb_id, count(channel) AS channels
    FROM raw_smbs
    LEFT JOIN raw_acquisitions USING (smb_id)
    GROUP BY smb_id
),
treated(mart, capture_month, fee, times, treatment) AS (
    SELECT 'mart_virtual_card_lifecycle', capture_month, fee, 1,
        CASE
            WHEN is_orphan_vc THEN 'orphan_card'
            WHEN channels IS NULL THEN 'unknown_smb'
            WHEN final_status = 'chargebacked' THEN 'chargebacked'
            WHEN place > 1 THEN 'extra_capture'
            ELSE 'counted'
        END
    FROM captures
    JOIN fct_payment_lifecycle AS cards
        ON cards.virtual_card_id IS NOT DISTINCT FROM captures.virtual_card_id
    LEFT JOIN smbs USING (smb_id)
    UNION ALL
    SELECT 'mart_channel_unit_economics', capture_month, fee, channels,
        CASE
            WHEN raw_invoices.invoice_id IS NULL THEN 'no_invoice'
            WHEN channels IS NULL THEN 'unknown_smb'
            WHEN channels = 0 THEN 'no_channel'
            ELSE 'counted'
        END
    FROM captures
    LEFT JOIN raw_invoices USING (invoice_id)
    LEFT JOIN smbs USING (smb_id)
)
SELECT
    mart,
    capture_month,
    treatment,
    count(*) AS captures,
    sum(fee)::DECIMAL(28, 4) AS logged_fees,
    sum(if(treatment = 'counted', fee * times, 0))::DECIMAL(28, 4) AS reported_fees
FROM treated
GROUP BY ALL
