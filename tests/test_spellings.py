"""One spelling per type, country and region."""

from vintagelake.operators.spellings import conform_catalogue

SCHEMA = "wineid long, type string, country string, regionid long, regionname string"
# Made-up spellings; the last accent of 'Rosé' is a character of its own.
WINES = [
    (1, "Rosé", "France", 7, "Loire"), (2, "Rosé", "FRANCE ", 7, "Loire  Valley"),
    (3, "rosé", " France", 7, "Loire Valley"), (4, None, "france", 7, None),
    (5, "Red", "Chile", None, " Maipo  Alto"), (6, "RED", None, None, "maipo alto"), (7, " ", "", 8, "Loire"),
]


def test_the_most_frequent_clean_text_is_chosen(spark):
    found = {r.wineid: tuple(r)[1:] for r in conform_catalogue(spark.createDataFrame(WINES, SCHEMA)).collect()}
    assert found == {
        1: ("Rosé", "France", 7, "Loire Valley", ["regionname"]),
        2: ("Rosé", "France", 7, "Loire Valley", ["country", "regionname", "type"]),
        3: ("Rosé", "France", 7, "Loire Valley", ["country", "type"]),
        4: (None, "France", 7, None, ["country"]),
        5: ("RED", "Chile", None, "Maipo Alto", ["regionname", "type"]),
        6: ("RED", None, None, "maipo alto", []),
        7: ("", "", 8, "Loire", ["type"]),
    }


def test_conforming_again_changes_nothing(spark):
    once = conform_catalogue(spark.createDataFrame(WINES, SCHEMA))
    again = conform_catalogue(once)
    assert again.where("size(changed_columns) > 0").count() == 0
    columns = ["wineid", "type", "country", "regionid", "regionname"]
    assert again.select(columns).exceptAll(once.select(columns)).count() == 0
