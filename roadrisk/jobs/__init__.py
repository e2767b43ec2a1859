"""Batch pipeline stages, which share state only through data stored in the workspace."""
