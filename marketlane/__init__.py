"""Retail event data on Spark: catalogs, reviews, invoices and their binary and JSON messages."""
