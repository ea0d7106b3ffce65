"""dimforge: build and incrementally maintain a dimensional sales warehouse on Spark.

Row-level change logs of normalised source tables become one change per business
entity; each entity keeps its full version history; dimensions pick a
slowly-changing-dimension type per column at read time; and a line-grain fact
table carries point-in-time surrogate keys and proportionally allocated header
charges. Every operator is a ``DataFrame -> DataFrame`` transformation planned
by Catalyst; jobs add the writes, the sync log and the run bookkeeping.
"""

__version__ = "0.1.0"
