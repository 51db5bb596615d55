-- uses: card_milestones
WITH disputes AS (
    SELECT virtual_card_id, max(amount) AS disputed
    FROM stg_payment_events
    WHERE event_type = 'chargeback'
    GROUP BY virtual_card_id
),
aged AS (
    SELECT *, captured_at + to_days(age_days) AS deadline
    FROM (SELECT *, unnest([15, 30, 45, 60]) AS age_days FROM card_milestones)
    LEFT JOIN disputes USING (virtual_card_id)
)
SELECT
    date_trunc('month', captured_at)::DATE AS capture_month,
    age_days,
    count(*) AS cards,
    count(*) FILTER (chargeback_at <= deadline) AS chargebacks,
    100 * chargebacks / cards AS chargeback_rate_pct,
    ifnull(sum(disputed) FILTER (chargeback_at <= deadline), 0)::DECIMAL(22, 2) AS chargeback_amount
FROM aged
WHERE virtual_card_id NOTNULL AND deadline <= '2026-03-31'
GROUP BY capture_month, age_days
