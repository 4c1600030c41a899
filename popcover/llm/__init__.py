"""Operators that turn raw text, pages and chats into training data.

Each module holds one operator with a general interface on DataFrames;
``jobs`` holds the ready-made jobs that read a folder of tables.  Nothing
else in the library imports this package.
"""
