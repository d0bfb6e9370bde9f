"""Operators that prepare a text corpus for training language models.

The rest of the library does not depend on this package.

Unless documented otherwise, an operator returns one row per input row, including duplicates,
treats null text as an empty string, ignores unrelated columns and returns an empty DataFrame for
empty input.
"""
