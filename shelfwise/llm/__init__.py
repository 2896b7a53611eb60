"""Preparing text collections for language-model training, at any size.

``queries`` runs each operator on a folder's ``documents`` table; the other
modules hold the operators.
"""
