"""Preparation of text corpora for language-model training, as Spark jobs.

Every module holds one operation with its own interface, and a function of
(spark, tables_dir) that applies it to a whole table.  Nothing outside this
package imports it.
"""
