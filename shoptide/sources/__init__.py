"""Readers for the landed topics and word lists."""
