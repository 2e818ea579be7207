"""Operators for preparing language-model training data at cluster scale.

Each module holds one operator with a general DataFrame interface; ``queries``
applies them to the tables of a data folder.
"""
