"""Operators for preparing text corpora: filtering, deduplication, classification, encoding.

Each module holds one operator that takes any DataFrame with a text column and names its columns
by argument.  ``queries`` applies them to the tables ``documents``, ``pages``, ``benchmark`` and
``labels`` of a folder.
"""
