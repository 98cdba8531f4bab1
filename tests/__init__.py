"""Tests for the chartveil library."""
