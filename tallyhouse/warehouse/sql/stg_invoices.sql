SELECT *, date_diff('day', invoice_sent_at::DATE, due_date)::INT AS net_days
FROM raw_invoices
