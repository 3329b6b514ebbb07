"""Readers and writers for campaign tables and side files."""
