"""Preparation of language-model training data: filtering, deduplication, mixing and tokens.

Every module holds one operator that takes and returns DataFrames;
``queries`` applies them to the tables of a folder. The rest of the library
does not depend on this subpackage.
"""
