"""Operators that prepare text for training language models.

Each module holds one operator as DataFrame-in, DataFrame-out functions;
``jobs`` applies them to landed tables.
"""
