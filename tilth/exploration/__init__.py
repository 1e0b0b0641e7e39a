"""Trends, rankings and relationships that guide feature selection."""
