"""The intensive-care sepsis pipeline, composed from the generic operators.

Each public function takes ``(spark, source)`` where source is a folder of
Parquet tables (or a ``vigil.sources.Tables``) and returns a lazy DataFrame.
Only this package knows item ids and clinical rules (see ``concepts``).
"""
