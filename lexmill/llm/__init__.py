"""Training data preparation for language models. Nothing else in the library imports this package.

``jobs`` applies the operators to the input tables. Unless documented otherwise, an operator returns
one result per input row, including duplicates, and treats null text as empty. Other columns are
preserved, but output columns overwrite any with the same name. Empty input produces an empty
result.
"""
