"""Yield models on MLlib: feature preparation, training, evaluation and persistence."""
