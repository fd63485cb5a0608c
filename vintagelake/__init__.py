"""vintagelake: a Spark-native catalogue of rated, tagged items.

The worked example is a wine catalogue with user ratings and food pairings.
The library ingests the catalogue feeds, checks their integrity, averages
ratings, normalises list-valued columns into a star schema with repeatable
surrogate keys, publishes clustered tables and answers faceted top-N and
drill-through queries, all with Spark's public DataFrame and SQL API.
"""

__version__ = "0.1.0"
