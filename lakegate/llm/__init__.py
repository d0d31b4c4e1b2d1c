"""Preparing text corpora for language-model training.

Each module holds one operator (DataFrame in, DataFrame out) and, beside it,
the job that applies it to a whole ``documents`` table. Nothing else in the
library imports this subpackage.
"""
