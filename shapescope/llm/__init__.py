"""Preparing web text for language-model training, on whole corpora.

Each module holds one operation over a table of documents (or pages):
near-duplicate joins, language identification, pseudonyms for personal data,
outlier rules, toxicity, source mixing, benchmark decontamination, main-text
extraction, line-level boilerplate, a quality classifier, token alignment,
repeated passages and a manifest with proofs. ``queries``
applies them to the tables of a folder.
"""
