"""adpulse: Spark-native analytics for mobile advertising logs.

The package turns raw comma-separated ad logs into a typed event table,
reports the ad funnel (requests, bids, wins, impressions, clicks and spend)
by any dimension, builds weighted audience tags and daily user profiles,
and merges profiles across device identifiers with connected components.

Layout:

* ``functions``  column expressions (blank tests, number parsing, geohash,
  funnel measures) that stay inside Spark's code generation;
* ``sources``    readers and writers (log text, lookups, profile store, sinks);
* ``operators``  DataFrame -> DataFrame building blocks;
* ``plans``      end-to-end jobs that read a folder of tables;
* ``streaming``  incremental versions of the area report and user profiles.
"""

__version__ = "0.1.0"
