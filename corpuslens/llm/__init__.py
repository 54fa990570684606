"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames; ``plans`` applies them to whole
tables.  ``text_arrays`` and ``pretokens`` hold what several of them share:
texts of an Arrow batch cut into words or tokenizer pre-tokens as numpy arrays.
"""
