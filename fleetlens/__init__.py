"""fleetlens: Spark jobs for parcel-delivery logs.

The library turns the brace-delimited stop log and the route summary CSV into
typed DataFrames, rolls stops up to route-days, fits one elastic-net line per
vehicle type and reports on the data's quality. It also covers word counts
over free-text notes. Everything is expressed with the DataFrame API so that
Catalyst plans it and the work spreads over the cluster.
"""

__version__ = "0.1.0"

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
