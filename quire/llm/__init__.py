"""Operators that prepare text for language-model training.

Each module holds one operator as ``DataFrame -> DataFrame`` functions with
their own parameters; ``queries`` applies them to tables on disk.
"""
