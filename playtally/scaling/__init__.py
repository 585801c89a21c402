"""Skew-resistant joins, window aggregates and rankings."""
