"""Readers for the four raw sources and the sentiment lexicon."""
