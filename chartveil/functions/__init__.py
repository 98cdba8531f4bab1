"""Spark column expressions for coding rules, dates and pseudonyms."""
