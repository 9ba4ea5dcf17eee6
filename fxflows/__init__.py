"""fxflows: cross-border payment and exchange-rate analytics on Apache Spark.

Transfers leaving the West African franc zone are cleaned into a star schema,
joined to daily exchange rates, and summarised into corridor volumes, channel
costs, a base-100 rate index and the spread of what arrives for a fixed amount
sent.  Every operator is a function from DataFrames to DataFrames built on
Spark's own primitives; the modules are:

- ``sources``: readers, landed-feed parsers and table writers.
- ``functions``: column expressions (exact decimal money, formatting, hashing).
- ``operators``: staging, star schema, marts, rates, indicators, checks, reports.
- ``streaming``: restartable Structured Streaming loads of landed files.
- ``plans``: whole jobs over a folder of tables (build, refresh, each report).
"""

from fxflows.config import Settings

__all__ = ["Settings"]
__version__ = "0.1.0"
