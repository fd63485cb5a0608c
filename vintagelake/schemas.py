"""Declared schemas of the feeds and of the star tables, with text lengths."""

from __future__ import annotations

from pyspark.sql import types as T

L, D, S = T.LongType(), T.DoubleType(), T.StringType()

WINE_FEED = T.StructType([
    T.StructField("wineid", L), T.StructField("winename", S), T.StructField("type", S),
    T.StructField("elaborate", S), T.StructField("grapes", S), T.StructField("abv", D),
    T.StructField("body", S), T.StructField("acidity", S), T.StructField("vintages", S),
    T.StructField("harmonize", S), T.StructField("wineryid", L), T.StructField("code", S),
    T.StructField("country", S), T.StructField("regionid", L), T.StructField("regionname", S),
    T.StructField("url", S), T.StructField("fetched_at", T.TimestampType()),
])
WINE_COLUMNS = [f.name for f in WINE_FEED.fields]
# The 15 descriptive wine columns: everything but the key and the delivery time.
WINE_ATTRIBUTES = [c for c in WINE_COLUMNS if c not in ("wineid", "fetched_at")]

WINERY_FEED = T.StructType([
    T.StructField("wineryid", L), T.StructField("wineryname", S),
    T.StructField("website", S), T.StructField("fetched_at", T.TimestampType()),
])

RATING_FEED = T.StructType([
    T.StructField("ratingid", L), T.StructField("userid", L), T.StructField("wineid", L),
    T.StructField("vintage", S), T.StructField("rating", D),
    T.StructField("date", T.TimestampNTZType()),
])
RATING_COLUMNS = [f.name for f in RATING_FEED.fields]

PICTURE_FEED = T.StructType([T.StructField("snacks", S), T.StructField("url", S)])

FEED_SCHEMAS = {
    "wine_feed": WINE_FEED,
    "winery_feed": WINERY_FEED,
    "rating_feed": RATING_FEED,
    "picture_feed": PICTURE_FEED,
}

# Declared maximum lengths (VARCHAR(n)) of the source columns, in characters.
DECLARED_LENGTHS = {
    "wine_feed": {"winename": 69, "type": 12, "elaborate": 33, "body": 17, "acidity": 6,
                  "code": 2, "country": 14, "regionname": 68, "url": 31},
    "winery_feed": {"wineryname": 255, "website": 90},
    "rating_feed": {"vintage": 255},
    "picture_feed": {"snacks": 16, "url": 31},
}

# Wine columns that a warehouse table may not hold as null.
WINE_REQUIRED_IN_WAREHOUSE = ["winename", "type", "elaborate", "abv", "body", "acidity",
                              "country", "regionid", "regionname", "wineryid", "harmonize"]

# Key column of each feed, and whether the key is unique only within a delivery.
FEED_KEYS = {
    "wine_feed": ("wineid", True),
    "winery_feed": ("wineryid", True),
    "rating_feed": ("ratingid", False),
    "picture_feed": ("snacks", False),
}

# Star tables, columns in their declared order; nullable flags as the warehouse declares.
WINES_TABLE = T.StructType([
    T.StructField("ABV", D, False), T.StructField("Acidity", S, False),
    T.StructField("Body", S, False), T.StructField("Country", S, False),
    T.StructField("Elaborate", S, False), T.StructField("Type", S, False),
    T.StructField("wine_url", S, True), T.StructField("Vintages", S, True),
    T.StructField("WineID", L, False), T.StructField("WineName", S, False),
    T.StructField("Avg_Rating", D, False),
])
WINERIES_TABLE = T.StructType([
    T.StructField("WineryID", L, False), T.StructField("WineryName", S, False),
])
REGIONS_TABLE = T.StructType([
    T.StructField("RegionID", L, False), T.StructField("RegionName", S, False),
])
HARMONIZE_TABLE = T.StructType([
    T.StructField("HarmonizeID", L, False), T.StructField("Harmonize", S, False),
    T.StructField("harmonize_url", S, True),
])
JOINED_TABLE = T.StructType([
    T.StructField("WineID", L, False), T.StructField("RegionID", L, False),
    T.StructField("WineryID", L, False), T.StructField("HarmonizeID", L, False),
])

STAR_SCHEMAS = {
    "wines_table": WINES_TABLE,
    "wineries_table": WINERIES_TABLE,
    "regions_table": REGIONS_TABLE,
    "harmonize_table": HARMONIZE_TABLE,
    "joined_table": JOINED_TABLE,
}

# Unique keys of the star tables, checked before publishing.
STAR_KEYS = {
    "wines_table": ["WineID"],
    "wineries_table": ["WineryID"],
    "regions_table": ["RegionID", "RegionName"],
    "harmonize_table": ["HarmonizeID"],
    "joined_table": [],
}


def ddl(schema: T.StructType) -> str:
    """The schema as a DDL column list, for CREATE TABLE statements."""
    return ", ".join(
        f"`{f.name}` {f.dataType.simpleString()}{'' if f.nullable else ' NOT NULL'}"
        for f in schema.fields
    )
