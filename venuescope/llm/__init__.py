"""Operators that prepare text corpora, vectors and URLs for language-model training."""
