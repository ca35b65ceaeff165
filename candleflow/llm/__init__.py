"""Text jobs for language-model training data: filters, deduplication, scoring, tokens, shards."""
