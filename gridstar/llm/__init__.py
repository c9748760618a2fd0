"""Operations for building a language-model training corpus on Spark.

Each module holds one operation with its own general interface and a thin
job of ``(spark, folder)`` that applies it to a whole table of that folder.
"""
