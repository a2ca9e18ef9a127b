"""Text corpus preparation for LLM training: filtering, deduplication, mixing, tokenization and archiving.

Operators take documents as a DataFrame with an integer ``doc_id`` column and a ``text`` column. Words are delimited
by ASCII whitespace, and null text is treated as empty. Extra columns never affect an operator, regardless of their
names. The rest of the library does not depend on this package.
"""
