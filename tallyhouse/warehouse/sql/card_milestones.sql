-- uses: stg_payment_events
WITH per_type AS (
    SELECT
        virtual_card_id,
        ifnull('type ' || event_type, 'none') AS kind,
        min(invoice_id) AS invoice_id,
        min(smb_id) AS smb_id,
        count(*) AS events,
        {
            'time': min(event_ts), 'amount': max(amount), 'fee': max(interchange_fee),
            'decline': max(decline_reason), 'chargeback': max(chargeback_reason)
        } AS figures
    FROM stg_payment_events
    GROUP BY virtual_card_id, kind
),
per_card AS (
    SELECT
        virtual_card_id,
        min(invoice_id) AS invoice_id,
        min(smb_id) AS smb_id,
        sum(events)::BIGINT AS event_count,
        map_from_entries(list((kind, figures))) AS step
    FROM per_type
    GROUP BY virtual_card_id
)
SELECT
    virtual_card_id, invoice_id, smb_id,
    step['type vc_issued'].time AS issued_at,
    step['type authorized'].time AS authorized_at,
    step['type captured'].time AS captured_at,
    step['type declined'].time AS declined_at,
    step['type expired'].time AS expired_at,
    step['type reissued'].time AS reissued_at,
    step['type chargeback'].time AS chargeback_at,
    coalesce(
        step['type captured'].amount, step['type vc_issued'].amount, step['type reissued'].amount
    ) AS amount,
    step['type captured'].fee AS interchange_fee,
    step['type declined'].decline AS decline_reason,
    step['type chargeback'].chargeback AS chargeback_reason,
    event_count
FROM per_card
