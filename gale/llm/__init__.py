"""Text, chat and vector operators for preparing language-model training data.

Each module holds one operator with a general interface and a query of ``(spark, sf_dir)`` that
applies it to a folder of tables. Nothing else in :mod:`gale` imports this subpackage.
"""
