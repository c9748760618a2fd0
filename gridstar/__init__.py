"""gridstar: a Spark-native load of an electricity distributor's star schema.

Raw registers, meter readings, grid incidents and state losses are cleaned,
keyed against an incrementally extended location dimension and loaded into
typed warehouse tables, all as DataFrame plans that Spark distributes.
"""

__version__ = "0.1.0"
