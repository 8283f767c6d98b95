"""Preparing text corpora for language-model training: counting, cleaning, de-duplicating, scoring and packing."""
