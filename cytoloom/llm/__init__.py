"""Text corpus preparation for language model training: filter, deduplicate, tokenize and shard."""
