"""DataFrame-to-DataFrame operators for catalogs, reviews, invoices, payloads and messages."""
