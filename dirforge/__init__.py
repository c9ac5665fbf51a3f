"""dirforge: a PySpark engine that builds a clean provider directory.

Three flows, each a chain of DataFrame operators:

* extract   stored crawl pages -> one provider record per reachable profile
* clean     provider records -> standard phone, address, email, tags, URL
* consolidate  raw record feeds -> one deduplicated master list

Page fetching is not part of the engine: pages arrive as a table and following
a link is an equi-join on a normalized URL key.
"""

__version__ = "0.1.0"
