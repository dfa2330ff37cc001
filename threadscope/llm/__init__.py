"""Operators for preparing language-model training data, and ready-made queries over them."""
