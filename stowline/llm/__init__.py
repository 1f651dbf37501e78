"""Operators that prepare a text corpus for language model training.

A *document* is a row with an integer ``doc_id`` and a ``text`` column. A *word* is a run of
characters other than space, tab, line feed, vertical tab, form feed and carriage return.
"""
