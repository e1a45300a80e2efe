"""Reusable DataFrame operators: filters, grouped metrics, windows, period comparison, top-k."""
