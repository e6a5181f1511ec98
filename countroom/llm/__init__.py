"""Operators that prepare text for training language models.

Nothing else in countroom imports this package, so it can be left out of an installation.
"""
