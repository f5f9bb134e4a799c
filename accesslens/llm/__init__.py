"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents, pages or vectors;
:mod:`accesslens.llm.jobs` applies them to stored tables.
"""
