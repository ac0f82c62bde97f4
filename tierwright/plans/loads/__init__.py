"""Jobs that load invoices and manual edits into tables."""
