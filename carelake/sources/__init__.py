"""Readers and writers for the raw, landed and processed zones."""
