"""Operators that prepare text corpora for training language models.

They take a DataFrame of documents with at least ``doc_id`` and ``text``. Other columns never affect
a result, whatever their names, and operators that filter or rewrite documents pass them through.
"""
