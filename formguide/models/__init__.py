"""Spark ML models trained on the form features. Features use only games from earlier dates."""
