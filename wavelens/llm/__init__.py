"""Operators that prepare text for training language models: cleaning, de-duplication, packing
and search over document, page and embedding tables."""
