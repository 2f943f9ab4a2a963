"""Text preprocessing for language model training: cleaning, deduplication, tokenisation and formatting.

Most operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Other columns are
ignored and may have any name. Ids may be null or duplicated: a "per document" result has one row for every
input row, and none for an empty table. The rest of the library does not depend on this package.
"""
