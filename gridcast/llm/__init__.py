"""Operators that prepare text corpora for language-model training.

Every operator takes and returns DataFrames and names the columns it reads, so other
columns, whatever their names, never interfere. Missing text counts as empty text.
"""
