"""Preparing text corpora for language-model training: cleaning, matching and mixing documents.

Nothing else in the library imports this subpackage.
"""
