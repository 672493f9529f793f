"""bazaar: analytics for an online clothing shop, built on Spark DataFrames.

The package turns the shop's raw exports (customers, orders, order lines,
catalog, stock units, depots), its landed JSON clickstream and its CSV drops
into staged models, marts and data-quality reports. Every function takes and
returns DataFrames so Catalyst sees whole plans; I/O lives at the edges in
``bazaar.sources`` and ``bazaar.streaming``.
"""

__version__ = "0.1.0"
