"""Shared test extracts and comparison helpers."""
