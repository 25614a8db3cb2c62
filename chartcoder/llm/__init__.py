"""Operators that turn raw web pages and documents into training data for language models.

Nothing else in the library imports this subpackage. See ``README.md`` in this directory for operator documentation.
"""
