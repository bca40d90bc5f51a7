"""Datasets, training, evaluation and baselines for the next-day direction model."""
