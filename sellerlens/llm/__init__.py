"""Operators that prepare text for language-model training.

Each module holds one operator over DataFrames of documents (or of chat
events); ``jobs`` applies them to a folder of tables.
"""
