"""Operators that turn raw text into training data for language models. Nothing else in the library depends on them.

All operators treat null text as an empty string and decode invalid UTF-8 bytes as replacement characters. Empty input
produces an empty result. Columns added by an operator overwrite input columns of the same name; all other columns pass
through unchanged, regardless of their names.
"""
