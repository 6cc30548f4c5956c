"""Text corpus preprocessing for LLM training: filtering, deduplication, mixing and packing."""
