"""Small hand-made feeds for edge cases. Every row is made up for the tests."""

from __future__ import annotations

import datetime as dt

from vintagelake.schemas import PICTURE_FEED, RATING_FEED, WINE_FEED, WINERY_FEED
from vintagelake.sources.feeds import Feeds

T0 = dt.datetime(2023, 10, 2, 6, 15)
T1 = dt.datetime(2023, 10, 9, 6, 15)


def wine(wineid, winename="Name", type="Red", country="Chile", regionid=1, url=None,
         harmonize="['Beef']", vintages="[2020]", abv=13.0, wineryid=1, regionname=None,
         acidity="High", body="Full-bodied", elaborate="Varietal", code="CL", fetched_at=T0):
    return (wineid, winename, type, elaborate, "['Grape']", abv, body, acidity, vintages,
            harmonize, wineryid, code, country, regionid,
            regionname if regionname is not None else f"Region {regionid}", url, fetched_at)


def feeds(spark, wines, ratings, pictures=None, wineries=None) -> Feeds:
    pictures = pictures if pictures is not None else [
        ("Beef", "p/beef.jpg"), ("Lamb", "p/lamb.jpg"), ("Soufflé", "p/souffle.jpg"),
        ("ColdCuts", "p/cold.jpg")]
    wineries = wineries if wineries is not None else [(1, "Winery One", "https://one.example", T0)]
    rating_rows = []
    for i, (wineid, score) in enumerate(ratings):
        rating_rows.append((i + 1, 100 + i, wineid, "2020", score, dt.datetime(2020, 1, 1 + i % 28)))
    return Feeds(
        wines=spark.createDataFrame(wines, WINE_FEED),
        wineries=spark.createDataFrame(wineries, WINERY_FEED),
        ratings=spark.createDataFrame(rating_rows, RATING_FEED),
        pictures=spark.createDataFrame(pictures, PICTURE_FEED),
    )


def catalogue(spark) -> Feeds:
    """Five wines: repeated foods, a missing picture, an empty list, an unrated wine,
    two wines sharing a name, a null URL."""
    wines = [
        wine(11, "Ridge", "Red", "Chile", 1, "u11", "['Beef', 'Cold Cuts','Lamb']", "[2020, 2019]"),
        wine(12, "Brook", "White", "France", 2, None, "['Soufflé', 'Beef']", "[2018, 'N.V.']"),
        wine(13, "Ridge", "Red", "Chile", 1, "u13", "['Lamb', 'Lamb']", "[]"),
        wine(14, "Vale", "Red", "France", 3, "u14", "['Beef']", "[2017]"),
        wine(15, "Peak", "Red", "Chile", 1, "u15", "[]", None),
    ]
    ratings = [(11, 4.0), (11, 4.5), (12, 3.0), (12, 3.0), (12, 3.0), (12, 3.5),
               (13, 4.0), (13, 4.5), (13, None), (15, 5.0)]
    return feeds(spark, wines, ratings)
