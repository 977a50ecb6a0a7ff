"""DataFrame-to-DataFrame transformations.

Operators are independent of table locations. Most are lazy; those that reuse an intermediate result or
iterate trigger Spark jobs when called, and materialize intermediate data in the shared directory.
"""
