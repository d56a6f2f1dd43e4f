"""Operators for preparing language-model training data: packing, mixing, search, deduplication,
web archives, toxicity, chat formatting, secret scanning and token counting."""
