"""Prepare text corpora for training language models: filter, deduplicate, score and pack them.

Document operators read the ``doc_id`` and ``text`` columns, never truncate the text, and ignore
all other columns regardless of name. Tasks process rows in chunks of a few megabytes, so memory
usage scales with the longest document rather than the partition size.
"""
