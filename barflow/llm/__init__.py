"""Operators that prepare and measure text corpora for training language models."""
