"""Predefined queries that run the jobs against a folder of input tables.

Every public function in the submodules takes a SparkSession and that folder, and returns a
DataFrame. Queries that write files do so in a new lake under `spark.checkpoint.dir`. Where a result
can be expressed in plain SQL, a DuckDB reference query is defined next to the function as
`<NAME>_SQL`, and the tests verify that the two results match.
"""
