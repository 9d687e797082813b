"""Operations of a training-data pipeline over tables of documents and web pages.

Nothing else in the library imports this subpackage. Each module holds one
operator with its own general interface; :mod:`vitrine.llm.jobs` applies them
to a folder of tables.
"""
