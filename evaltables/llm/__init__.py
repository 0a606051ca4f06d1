"""Operators that turn a corpus of documents into training data.

Each module holds one operator as a ``DataFrame -> DataFrame`` function; :mod:`.jobs` applies them
to the ``documents`` table of a folder. ``documents`` has ``doc_id``, ``text``, ``lang``, ``source``
and ``n_chars``; further columns are allowed and never read.
"""
