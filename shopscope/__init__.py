"""shopscope: e-commerce activity analytics on Spark DataFrames and Structured Streaming.

The library takes raw app logs, order-topic messages, database change entries and the
warehouse's daily sale table, and turns them into served tables (daily active devices,
orders, sales) and the reports read from them.  Every operator is a lazy
DataFrame -> DataFrame function; jobs under ``shopscope.plans`` wire sources, operators
and sinks together, and ``shopscope.streaming`` runs the same operators continuously.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
