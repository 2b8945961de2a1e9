"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame with ``doc_id`` and ``text`` columns. Unless documented otherwise, null text
is treated as an empty string, null and duplicate ids pass through unchanged, each input row
produces one output row, extra columns of any name are ignored, and empty input gives empty output.
"""
