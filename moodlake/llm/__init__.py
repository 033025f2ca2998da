"""Operators that clean, deduplicate and pack a text corpus for language-model training."""
