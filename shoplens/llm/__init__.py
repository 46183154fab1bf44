"""Operators that prepare training text: sharding, near duplicates, packing, filters, tokens."""
