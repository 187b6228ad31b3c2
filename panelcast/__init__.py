"""panelcast: Spark-native analytics for indicator panels.

An indicator panel holds values by area, indicator and year. The package reshapes
wide CSV releases into a typed long table, merges a revision feed into the current
panel, fits segmented linear trends to every series at once and extends them into
forecasts, and estimates past and projected poverty headcounts from mean income and
quintile income shares.

Every operator is a plain ``DataFrame -> DataFrame`` function built from Spark's
own DataFrame functions, so Catalyst plans, partitions and pushes down the work.
"""

__version__ = "0.1.0"
