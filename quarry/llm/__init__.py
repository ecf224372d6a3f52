"""Operators that turn a crawled text corpus into training data.

Quality rules, token counts, duplicate search, decontamination, personal data,
licences, archives, token files and packing. Each module holds one operator
with its general interface and one ``*_job(spark, data_dir)`` that applies it
to a whole table. Nothing else in the library imports this subpackage.
"""
