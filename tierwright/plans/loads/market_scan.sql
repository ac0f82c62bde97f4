SELECT * FROM invoices WHERE dataset = 'M02'
