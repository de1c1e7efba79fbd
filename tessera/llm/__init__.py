"""Operators that prepare text corpora for training language models.

Each module is one operator: functions over DataFrames, and a function of
(spark, folder of tables) that applies it to a whole table.  Nothing outside
this subpackage imports it.
"""
