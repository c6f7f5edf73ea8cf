"""Operators that turn raw documents, conversations and vectors into language-model training data.

Nothing else in the package imports this subpackage, so it can be left out of an installation.
"""
