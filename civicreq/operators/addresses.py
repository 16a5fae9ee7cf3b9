"""Boroughs of requests that have only an address, from other requests at the same, perhaps misspelt, address."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicreq.functions.boroughs import BOROUGHS, borough_for_zip
from civicreq.functions.missing import is_missing
from civicreq.operators.cleaning import read_null_tokens

ADDRESS = "incident_address"


def comparable_address(address: Column) -> Column:
    """The address in upper case with single blanks; NULL if it is missing or blank."""
    single = F.regexp_replace(F.trim(F.upper(address)), " +", " ")
    return F.when(~is_missing(address) & (single != ""), single)


def numbered_words(address: Column) -> Column:
    """The words with a digit, such as house numbers and numbered streets, in order."""
    return F.array_join(F.filter(F.split(address, " "), lambda word: word.rlike("[0-9]")), " ")


def similar_addresses(searched: DataFrame, known: DataFrame, edits: int = 2) -> DataFrame:
    """``address, other, edits`` for addresses of both tables at most so many edits apart, with equal numbered words.

    An edit inserts, deletes or replaces a character. A known address is cut into one piece more than there may be edits, so one
    piece is unharmed in any match and lies at most ``edits`` characters from its place: only addresses with such a
    piece in common are measured. Both tables have distinct values in ``address``.
    """
    count = edits + 1

    def bound(length: Column, i: Column) -> Column:
        return F.floor(i * length / count).cast("int")

    piece = F.explode(F.sequence(F.lit(0), F.lit(edits))).alias("i")
    pieces = known.select(F.col("address").alias("other"), F.length("address").alias("length"), piece)
    start, end = bound(F.col("length"), F.col("i")), bound(F.col("length"), F.col("i") + 1)
    pieces = pieces.select("other", "length", "i", numbered_words(F.col("other")).alias("numbers"),
                           F.expr("other").substr(start + 1, end - start).alias("piece"))
    places = searched.select("address", F.explode(F.sequence(
        F.greatest(F.lit(1), F.length("address") - edits), F.length("address") + edits)).alias("length")).select("*", piece)
    places = places.select("*", F.explode(F.sequence(F.lit(-edits), F.lit(edits))).alias("shift"))
    start, end = bound(F.col("length"), F.col("i")), bound(F.col("length"), F.col("i") + 1)
    places = places.where((start + F.col("shift") >= 0) & (end + F.col("shift") <= F.length("address"))).select(
        "address", "length", "i", numbered_words(F.col("address")).alias("numbers"),
        F.col("address").substr(start + F.col("shift") + 1, end - start).alias("piece")).distinct()
    met = places.join(pieces, ["numbers", "length", "i", "piece"]).select("address", "other").distinct()
    return met.withColumn("edits", F.levenshtein("address", "other", edits)).where("edits >= 0")


def split_lost(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows without a borough that their ZIP does not give either, and all others; null tokens are read as NULL."""
    rows = read_null_tokens(raw)
    lost = F.coalesce("borough", borough_for_zip("incident_zip")).isNull()
    return rows.where(lost), rows.where(~lost)


def boroughs_of_addresses(raw: DataFrame) -> DataFrame:
    """``address, borough, edits, outcome`` for every distinct address of the requests that have no borough otherwise.

    Requests with a stated borough and a similar address vote, those with the fewest edits only. ``outcome`` is ``found``, ``tie``
    if several boroughs lead, or ``no_match``; ``borough`` is NULL unless found and ``edits`` NULL without a match.
    """
    lost, others = split_lost(raw.select("borough", "incident_zip", ADDRESS))
    address = comparable_address(F.col(ADDRESS)).alias("address")
    searched = lost.select(address).where("address is not null").distinct()
    votes = others.where(F.col("borough").isin(*BOROUGHS)).select(address, "borough").where("address is not null").groupBy(
        "address", "borough").agg(F.count(F.lit(1)).alias("n"))
    known = votes.select("address").distinct()
    same = searched.join(known, "address", "left_semi").select("address", F.col("address").alias("other"), F.lit(0).alias("edits"))
    near = similar_addresses(searched.join(known, "address", "left_anti"), known)
    fewest = Window.partitionBy("address")
    near = near.withColumn("fewest", F.min("edits").over(fewest)).where("edits = fewest").drop("fewest")
    counted = same.unionByName(near).join(votes.withColumnRenamed("address", "other"), "other").groupBy(
        "address", "edits", "borough").agg(F.sum("n").alias("n"))
    leading = counted.groupBy("address", "edits").agg(F.max("n").alias("most"), F.max_by("borough", "n").alias("borough"),
                                                      F.collect_list("n").alias("all"))  # five boroughs at most
    ties = F.size(F.filter("all", lambda n: n == F.col("most"))) > 1
    found = leading.select("address", F.when(~ties, F.col("borough")).alias("borough"), "edits", F.when(ties, "tie").otherwise("found").alias("outcome"))
    return searched.join(found, "address", "left").fillna("no_match", ["outcome"])


def with_found_boroughs(lost: DataFrame, boroughs: DataFrame) -> DataFrame:
    """The ``lost`` rows (see ``split_lost``) with the borough that their address gives, ``edits`` and ``outcome``.

    ``boroughs`` comes from ``boroughs_of_addresses``. ``outcome`` is ``no_address`` where the address is missing.
    """
    found = lost.drop("borough").withColumn("address", comparable_address(F.col(ADDRESS))).join(boroughs, "address", "left")
    return found.fillna("no_address", ["outcome"]).drop("address")
