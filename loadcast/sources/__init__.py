"""Readers for landed data with explicit schemas, and writers for output tables."""
