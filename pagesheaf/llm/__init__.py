"""Operators that prepare a corpus of documents for training language models.

Nothing else in the library depends on this package. :mod:`pagesheaf.llm.documents` describes how all of the
operators handle edge-case input, and :mod:`pagesheaf.llm.queries` applies them to a folder of tables.
"""
