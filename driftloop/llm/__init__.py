"""Preparing text for language-model training: each module holds one operator on DataFrames.

The operators take any DataFrame with an id and a text column and return DataFrames;
``queries`` applies them, with production settings, to the tables of one folder.
"""
