"""Text corpus preprocessing for language model training.

All operators take documents with ``doc_id`` and ``text`` columns and follow these conventions:

* Null text is treated as an empty string, and long texts are never truncated.
* Rows with null or duplicate ids are kept and evaluated on their own text, unless documented otherwise.
* Empty input produces an empty result with the usual schema.
* Extra columns may have any name. When passed through, they are overwritten by output columns of the same name.

Nothing else in the library depends on this package.
"""
