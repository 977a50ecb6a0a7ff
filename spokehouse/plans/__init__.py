"""Named queries over a data folder.

Each is a function of a session and a folder that holds the raw tables as `<name>.parquet`. A query that
writes takes a `target` folder, and uses a new one in the shared folder if none is given.

Beside each module lies one with the same queries as plain DuckDB SQL. That SQL states what a query
means, with no regard for scale, and the tests compare the two.
"""
