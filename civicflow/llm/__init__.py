"""Operators that prepare text corpora for language-model training: filtering, de-duplication, mixing, packing."""
