"""Data-quality reports on the raw harvest and climate tables."""
