"""Data sources and sinks: the data lake, the warehouse and the serving layer."""
