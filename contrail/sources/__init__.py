"""Readers for flight tables and raw flight export lines."""
