"""Preparation of text corpora for training language models.

Each module holds one operator over a table of texts, pages or vectors;
``queries`` applies them to a folder of tables.
"""
