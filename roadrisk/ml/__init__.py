"""Preprocessing, classifiers, model search, scoring and explanation."""
