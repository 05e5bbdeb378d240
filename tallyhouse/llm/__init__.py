"""Operators that prepare a text corpus for training a language model.

Each takes a DataFrame and the names of its input columns. Functions named ``with_*`` preserve all
input rows and columns and add new columns. Text offsets are zero-based code point indices, and end
offsets are exclusive.
"""
