-- uses: stg_payment_events, stg_smbs
WITH failures AS (
    SELECT
        *,
        date_trunc('month', event_ts)::DATE AS event_month,
        lower(trim(if(event_type = 'declined', decline_reason, chargeback_reason), ' ')) AS given,
        if(given <> '', given, 'unknown') AS reason
    FROM stg_payment_events
    LEFT JOIN stg_smbs USING (smb_id)
    WHERE event_type IN ('declined', 'chargeback')
)
SELECT
    event_month, industry, event_type, reason,
    count(*) AS events,
    count(DISTINCT virtual_card_id) AS cards,
    ifnull(sum(amount), 0)::DECIMAL(22, 2) AS amount,
    100 * events / sum(events) OVER (PARTITION BY event_month, industry, event_type) AS share_pct
FROM failures
GROUP BY event_month, industry, event_type, reason
