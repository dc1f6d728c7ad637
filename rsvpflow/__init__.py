"""rsvpflow: a Spark-native analytics engine for streams of event RSVPs.

RSVP documents arrive as line-delimited JSON (landed feed files or a message
log).  The library parses them into typed columns, keeps an append-only
flattened archive and four first-write-wins serving tables (cities, events,
groups, events per group), answers lookups over those tables and computes
trailing-window reports: activity per country, active groups per US state and
the most popular topic per country.

Everything is expressed with DataFrame and Structured Streaming operations, so
the same functions run on a batch or a stream, on one machine or a cluster.
"""

__version__ = "0.1.0"
