"""The operators bound to the film, web and basketball tables.

Every public function here takes ``(spark, root)``, where ``root`` is the
folder holding the input tables as ``<name>.parquet``, and returns a
DataFrame; those that must materialise a table first write it under the
session's checkpoint directory and read it back.
"""
