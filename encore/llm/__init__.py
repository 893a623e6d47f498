"""Preparation of text corpora for training language models.

Every operator takes and returns DataFrames; ``encore.llm`` builds on the
general helpers of the library, and nothing else in the library depends on it.
"""
