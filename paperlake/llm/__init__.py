"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own interface; ``paperlake.llm.jobs`` runs each
of them over a data directory. Nothing else in the library imports this subpackage.
"""
