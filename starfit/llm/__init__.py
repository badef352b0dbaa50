"""Preprocessing of document and web page corpora for language model training.

An operator takes a DataFrame and returns all of its rows, including duplicates, with the operator's output columns
added. An input column with the same name as an output column is overwritten; all other columns pass through unchanged.
Null text is treated as an empty string, and an empty input produces an empty output. Nothing else in the library
imports this package.
"""
