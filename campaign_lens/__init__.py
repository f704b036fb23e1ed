"""Spark-native analytics for member marketing campaigns.

The package reads a campaign database's tables under typed contracts, reconciles
member ids spelled in many ways, selects audiences through ordered per-segment
exclusion cascades, runs stored data-quality rules, and reports SMS, mail and
call engagement together with the loans each campaign places.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's own
functions, so plans stay inside the JVM and Catalyst can prune, push down and
re-plan them.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
