"""Operators that clean, de-duplicate and mix text for language-model training.

Nothing else in the library imports this package.
"""
