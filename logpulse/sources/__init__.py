"""Readers for stored tables, text files and streaming message sources."""
