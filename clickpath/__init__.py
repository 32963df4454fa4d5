"""Clickstream attribution and funnel analytics on Spark.

Reads nested, date-sharded web-shop events, classifies them into discovery
actions and funnel stages, credits each funnel step to a discovery action and
builds the journey table, the Sankey edge table and funnel reports - all as
DataFrame operations that Catalyst plans and Spark runs across the cluster.
"""

__version__ = "0.1.0"
