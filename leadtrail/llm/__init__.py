"""Text corpus preprocessing for language model training.

Each document is a row with an integer ``doc_id`` and a ``text``. IDs may be null or duplicated,
and null text is treated as empty. An operator either adds columns to its input, overwriting any
with the same name, or returns its own narrow schema and drops columns it was not asked to keep.
"""
