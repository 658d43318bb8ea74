"""Generic DataFrame transformations that compose with ``DataFrame.transform``.

Column naming convention: ``text`` is raw text, ``word`` is a token and ``n`` is a count.
``by`` and ``document`` are lists of grouping columns.
"""
