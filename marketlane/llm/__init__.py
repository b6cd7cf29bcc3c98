"""Preparing text corpora: extraction, de-duplication, classification and tokenisation."""
