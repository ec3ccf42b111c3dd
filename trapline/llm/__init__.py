"""Preparation of language-model training text, as Spark jobs over whole tables.

Each module is one operator with its own interface; ``jobs`` applies them to a
folder of landed tables.
"""
