"""Operators that prepare text for training language models.

Documents are rows with an integer `doc_id` and a `text`. Each operator reads only the columns it specifies, so
extra columns never cause name conflicts. Null text is treated as empty, texts are never truncated, and empty
input produces an empty result. Each operator documents how it handles null ids and duplicate rows.
"""
