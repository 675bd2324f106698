"""Predefined queries over a folder of input tables (see `sources.tables`).

Every public function takes `(spark, folder)` and returns a DataFrame. Plans that run a batch or streaming
job do a trial run: they write to the shared scratch folder and return the output read back from it.

Each module has a companion `_sql` module with reference queries in DuckDB SQL, written independently of
the Spark code. The tests compare their results.
"""
