"""Incrementally update the stored climate tables as readings arrive, with no lateness limit."""
