"""Text corpus preparation for language model training: extraction, filtering, deduplication, scoring and mixing.

Unless an operator states otherwise, its input documents are any DataFrame with a long ``doc_id`` and a string
``text`` column. Columns added by an operator overwrite input columns of the same name.
"""
