"""Preparation of text corpora for language-model training: tokens, archives,
packing, licence scans, duplicate detection, fingerprints and language."""
