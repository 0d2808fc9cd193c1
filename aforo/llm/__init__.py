"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless
documented otherwise, they treat null text as empty, never truncate long text, process each row
independently (including duplicates and null IDs), and return empty output for empty input.
Operators that add columns overwrite any with the same name and leave the rest unchanged.

`aforo.llm.jobs` applies each operator to the tables in a data directory. Nothing outside this
package depends on it.
"""
