"""Entry points: each job takes (spark, tables_dir, **parameters) and returns a DataFrame.

``tables_dir`` is a folder of landed tables (``<name>.parquet``). Jobs that keep
tables write them under the shared folder named by ``spark.checkpoint.dir``, keyed
by the input folder, and return what they wrote read back with a declared schema.
"""
