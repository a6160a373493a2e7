"""Training-data preparation: extraction, deduplication, filtering, search and tokenising of text corpora."""
