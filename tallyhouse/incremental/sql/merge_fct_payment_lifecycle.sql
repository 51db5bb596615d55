-- uses: fct_payment_lifecycle, rebuilt_fct_payment_lifecycle
SELECT changed.*, if(started.event_count ISNULL, 'inserted', 'updated') AS change
FROM (FROM rebuilt_fct_payment_lifecycle EXCEPT FROM fct_payment_lifecycle) AS changed
LEFT JOIN fct_payment_lifecycle AS started
    ON started.virtual_card_id IS NOT DISTINCT FROM changed.virtual_card_id
