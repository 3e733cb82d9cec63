"""Operators that turn a table of raw documents into training data for language models.

Documents have an integer ``doc_id`` and a string ``text``. Each operator returns one row per input
row, with its results as added columns, so empty input gives empty output. An input column with the
same name as an output column is overwritten; all other columns pass through, regardless of name.

A word is a sequence of characters other than space, tab, line feed, vertical tab, form feed and
carriage return. Texts are always processed whole, so task memory scales with the longest text.
"""
