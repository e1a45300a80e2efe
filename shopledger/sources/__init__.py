"""Readers for the raw export tables and CSV exports, and writers for result tables."""
