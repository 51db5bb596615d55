-- uses: delivery_defects
SELECT inbound.* REPLACE (
    TRY_CAST(enrolled_at AS TIMESTAMP) AS enrolled_at,
    TRY_CAST(activated_at AS TIMESTAMP) AS activated_at,
    TRY_CAST(churned_at AS TIMESTAMP) AS churned_at
)
FROM (SELECT DISTINCT * FROM inbound_smbs) AS inbound
JOIN delivery_defects USING (delivery_id)
WHERE table_name = 'inbound_smbs' AND defect ISNULL
