"""Readers for feed files and tables, and helpers for replaying an archived feed."""
