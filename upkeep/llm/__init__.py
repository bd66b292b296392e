"""Text corpus preprocessing for language model training.

Every operator takes a DataFrame with `doc_id` and `text` columns and processes each text in full. Unless its
docstring says otherwise:

- a null text is treated as empty, and a null `doc_id` is preserved and sorts last;
- duplicate rows are treated as separate documents, each with its own result;
- extra columns are ignored regardless of their names, and filters pass them through unchanged;
- an empty input produces an empty result with the usual schema.

`upkeep.llm.jobs` applies the operators to a directory of tables.
"""
