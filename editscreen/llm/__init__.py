"""Text corpus preparation for language model training: filtering, deduplication, search, tokenization and archiving.

The operators read ``documents`` (doc_id, text, ...), ``embeddings`` (vec_id, embedding), ``pages`` (page_id, url,
html) and ``conversations`` (conv_id, turn, role, text). Nothing else in the library depends on this package.
"""
