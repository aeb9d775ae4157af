"""Jobs: each reads a tables folder and returns the answer as a DataFrame.

Every job takes ``(spark, tables_dir)`` plus keyword parameters with the
defaults of the feed and the menu, so it can be scheduled as is or called
with other ranges, anchors and widths.
"""
