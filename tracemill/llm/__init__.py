"""Operators for preparing language-model training data, each a Spark job over tables of texts or vectors."""
