"""linkflow: road-traffic analytics on Spark.

Vehicle trajectories become time-slotted position messages; messages are
archived and summarised per road link with Structured Streaming; batch jobs
answer range questions over the archive (least traffic, highest mean speed,
longest routes).  Every operator is a function from DataFrame to DataFrame
built from Spark's own expressions, so batch and streaming share the same
code and Catalyst plans the work.
"""

__version__ = "0.1.0"
