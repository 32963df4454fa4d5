"""Readers for the event export and catalogs, and atomically replaced result tables."""
