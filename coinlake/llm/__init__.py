"""Operators that prepare text collections for language-model training.

Each module holds one operator: a function of DataFrames with its own parameters.
``queries`` applies them to whole tables of a data folder, and ``corpus_pipeline.py`` at the
top of the repository chains five of them.
"""
