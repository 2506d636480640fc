"""Operators that prepare text for training language models.

Each module holds one operator with a general DataFrame interface; ``jobs`` applies them to the
``documents``, ``labels``, ``pages`` and ``benchmark`` tables.
"""
