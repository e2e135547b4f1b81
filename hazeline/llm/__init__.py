"""Text corpus preprocessing for language-model training.

Operators take DataFrames with an integer ``doc_id`` and a ``text``; :mod:`hazeline.llm.queries` applies them to the
tables of a data folder. All columns are nullable, ids and entire rows may be duplicated, and extra columns are
allowed. Each operator's docstring describes how it handles these cases.

Nothing else in the library depends on this package.
"""
