"""Operators that prepare text for training language models: cleaning, scoring, de-duplication, search, packing."""
