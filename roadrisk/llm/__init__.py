"""Text corpus preprocessing for language models: scan, filter, deduplicate, score and tokenize."""
