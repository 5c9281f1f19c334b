"""Operators for preparing language-model training data: scoring, tokenizing, filtering,
deduplicating, searching and packing documents at scale. Nothing else in the library imports them."""
