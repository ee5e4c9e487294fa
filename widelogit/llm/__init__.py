"""Operators that turn raw documents into training data for language models.

Operators read only the columns they explicitly reference, so other columns can have any name. The
rest of the library does not depend on this subpackage.
"""
