"""Operators that prepare training data for language models. Nothing else in the library depends on them.

A document DataFrame has the columns ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``. Reporting operators
read only the columns they need, and operators that filter or transform documents pass all other columns through,
so extra columns never collide with an operator's own. Lineage is truncated by writing tables under
``spark.checkpoint.dir``, and all randomness is derived from hashes of the data, so a task retried after executor
loss produces the same rows.
"""
