-- uses: stg_payment_events, stg_smbs
SELECT events.*, industry, smbs.smb_id NOTNULL AS has_smb
FROM stg_payment_events AS events
LEFT JOIN stg_smbs AS smbs ON smbs.smb_id = events.smb_id
WHERE event_type = 'captured'
