"""Operators for preparing text as model training data: filtering, deduplication, tokenisation, packing and archives."""
