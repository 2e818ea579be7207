"""Readers for broker messages, catalog feeds and operational logs."""
