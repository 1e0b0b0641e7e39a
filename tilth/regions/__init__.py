"""Normalize department names and match them to official region names."""
