"""Operators that prepare text corpora for training language models.

Each module contains one operator or shared helper, and :mod:`topicloom.llm.queries` applies the
operators to a directory of tables. Nothing else in the library depends on this package.
"""
