-- uses: fct_payment_lifecycle, stg_smbs
SELECT
    virtual_card_id,
    smb_id,
    date_trunc('month', ifnull(issued_at, reissued_at))::DATE AS issue_month,
    industry,
    if(('0x' || md5(virtual_card_id)[8])::INT & 1 = 0, 'visa', 'mastercard') AS card_network,
    is_reissued_vc, invoice_had_reissue, was_first_time_success, final_status,
    amount, interchange_fee,
    date_diff('microsecond', ifnull(issued_at, reissued_at), captured_at) AS capture_micros
FROM fct_payment_lifecycle
JOIN stg_smbs USING (smb_id)
WHERE NOT is_orphan_vc
