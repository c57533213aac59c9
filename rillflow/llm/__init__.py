"""Operators and jobs that prepare text for language-model training."""
