"""Yearly climate features, and the tables that join them to yields."""
