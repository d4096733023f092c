"""Operators for preparing training text: licence scans, quality and language
models, near-duplicate and repeated-passage removal, mixing and packing."""
