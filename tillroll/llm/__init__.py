"""Text preprocessing for LLM training: extraction, scoring, filtering, deduplication, mixing and tokenisation."""
