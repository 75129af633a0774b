"""Operators that prepare text for training language models.

Every operator takes and returns DataFrames. Text operators read the columns
``doc_id`` and ``text`` and ignore all others, so extra columns never clash.
``queries`` holds one ``(spark, tables_dir)`` function per report over landed tables.
"""
