"""Preparation of text corpora for language-model training: duplicates,
quality, secrets, licences, languages, mixing and tokens."""
