"""Code property graphs of Python corpora, built and queried with Spark.

The package turns a table of Python source files into graph nodes and
syntax, control-flow, data-flow and call edges with stable IDs, encodes them
as versioned events, keeps a graph store and a per-file metadata store
current from those events, and answers graph, metadata and audit queries.

Only one step runs Python on executors: flattening a parsed file into syntax
rows (:mod:`cpgspark.operators.syntax`).  Everything after it is DataFrame
windows, joins and aggregates that Catalyst plans.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
