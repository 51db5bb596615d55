-- uses: fct_invoices, rebuilt_fct_invoices
SELECT *, if(invoice_id IN (SELECT invoice_id FROM fct_invoices), 'updated', 'inserted') AS change
FROM (FROM rebuilt_fct_invoices EXCEPT FROM fct_invoices)
