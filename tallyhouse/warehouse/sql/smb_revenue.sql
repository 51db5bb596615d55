-- uses: paid_invoices
SELECT
    smb_id,
    ifnull(sum(invoice_amount), 0)::DECIMAL(22, 2) AS gmv,
    ifnull(sum(total_interchange_fee), 0)::DECIMAL(22, 4) AS revenue
FROM paid_invoices
WHERE smb_id NOTNULL
GROUP BY smb_id
