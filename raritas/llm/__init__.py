"""Operators that prepare a text corpus for language-model training.

Each module holds one operator as a ``DataFrame -> DataFrame`` function with
its own parameters; ``queries`` applies them to whole tables.  Nothing else in
the library imports this subpackage.
"""
