"""Text corpus preparation for language-model training: extraction, filtering, deduplication, packing and sharding.

Each input row is a separate document. Ids are not primary keys, so they may be null or duplicated. Operators read only
the specified columns and are unaffected by any other columns, regardless of their names.
"""
