"""Operators that prepare text, tokens and vectors for training language models."""
