"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general ``DataFrame -> DataFrame`` interface;
``jobs.py`` runs them over a folder of tables. Nothing outside this subpackage uses it.
"""
