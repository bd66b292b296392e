"""Failure classifiers, hyperparameter tuning, and remaining useful life regression."""
