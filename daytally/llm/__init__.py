"""Operators that turn raw documents into training data for language models.

Every operator takes DataFrames and returns its input rows with result columns added. A result
column replaces an input column of the same name; all other input columns pass through unchanged.
"""
