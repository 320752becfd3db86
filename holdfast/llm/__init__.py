"""Text corpus preprocessing for language-model training.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Operators read only their
documented columns. Those that return documents pass all other columns through, and an output
column overwrites any input column with the same name. Nothing else in holdfast imports this
package.
"""
