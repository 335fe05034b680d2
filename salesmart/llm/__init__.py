"""Preparing text corpora for language-model training.

Each module holds one operator over DataFrames; ``jobs`` applies them to the
stored tables. ``corpus_pipeline.py`` at the top of the repository chains the
filtering, deduplication, mixing and packing operators.
"""
