"""DataFrame transformations that are independent of the lake's storage layout.

Most are lazy. Those that reuse or iterate over an intermediate result materialize it eagerly.
"""
