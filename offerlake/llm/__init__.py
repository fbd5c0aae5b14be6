"""Operators that prepare text corpora for language-model training.

Every operator takes and returns DataFrames.  ``queries`` applies each one to
the stored ``documents`` or ``pages`` table of a folder.
"""
