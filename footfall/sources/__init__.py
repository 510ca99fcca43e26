"""Readers with explicit schemas, and writers that never expose partial output."""
