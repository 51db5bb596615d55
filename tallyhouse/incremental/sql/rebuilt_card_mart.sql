-- uses: all_events
WITH raw_payment_events AS (FROM all_events)
FROM (${mart_virtual_card_lifecycle})
