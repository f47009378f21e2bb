"""litterscope: river-litter survey analytics on Spark.

Volunteers travel along rivers (a *campaign*) logging GPS fixes and litter
sightings.  This package matches both to a river network, measures the river
length each survey monitored, computes litter per kilometre by campaign, river
and segment, routes sightings along the network to the sea, and publishes
incrementally refreshed tables and GeoJSON features.  Every job is a Spark
DataFrame plan over whole tables.
"""

__version__ = "0.1.0"
