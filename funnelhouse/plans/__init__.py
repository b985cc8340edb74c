"""Report definitions. Each takes a `Warehouse` and returns a lazy DataFrame.

Every subpackage has a `queries` module with preconfigured entry points that take a SparkSession and
a landing directory, and a `sql` folder with the reference SQL used by the tests.
"""
