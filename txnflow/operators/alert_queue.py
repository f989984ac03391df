"""A daily queue of the most suspicious transfers, by what earlier days' labels taught.

The model is naive Bayes over a transfer's hour, size, format, currencies and direction.
It is kept as sums: how many labelled transfers, and how many of them laundering, had each
value on each day. A day's model adds up the days before it, so it is learned forward in time
in one pass over the table and can be carried on by adding a day's sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnflow.functions.time import utc_date, utc_hour_of_day
from txnflow.schema import TYPED_FIELDS
from txnflow.tables import stored

#: Texts count as one of so many values, and sizes as one of these steps, which bounds the model's size.
TEXT_VALUES, SIZES = 32, 100
#: Values of each trait: format and hour, format and size, currency, same currency, same bank.
TRAITS = (TEXT_VALUES * 24, TEXT_VALUES * SIZES, TEXT_VALUES, 2, 2)
#: Parts that rows of one day and score are numbered in.
SLICES = 32


def _features() -> Column:
    """A value for each trait of a transfer, all different numbers from 0; a missing field is a value of its own."""
    half_steps = F.floor(F.log2(F.greatest(F.col("Amount_Paid").cast("double"), F.lit(0.5))) * 2) + 2
    text = lambda name: F.pmod(F.xxhash64(name), F.lit(TEXT_VALUES))
    same = lambda a, b: (F.col(a) == F.col(b)).cast("long")
    kind = text("Payment_Format")
    traits = (
        kind * 24 + utc_hour_of_day("Timestamp"),
        kind * SIZES + F.least(half_steps, F.lit(SIZES - 1)),
        text("Payment_Currency"),
        same("Payment_Currency", "Receiving_Currency"),
        same("From_Bank", "To_Bank"),
    )
    first = [sum(TRAITS[:k]) + k for k in range(len(TRAITS))]
    return F.array(*[(F.coalesce(trait + 1, F.lit(0)) + start).cast("int") for trait, start in zip(traits, first)])


def daily_models(transfers: DataFrame) -> DataFrame:
    """For each day with transfers the ``weights`` of values and the laundering ``rate``, from earlier days.

    A value's weight is the logarithm of how often its labelled transfers were laundering,
    against what the rate makes expected; one expected case damps rare values.
    """
    rows = transfers.where(F.col("Timestamp").isNotNull()).select(utc_date("Timestamp").alias("day"), F.col("Is_Laundering").alias("bad"), _features().alias("values"))
    every = F.concat(F.array(F.lit(None).cast("int")), F.when(F.col("bad").isNotNull(), F.col("values")).otherwise(F.array().cast("array<int>")))
    sums = stored(rows.select("day", "bad", F.explode(every).alias("value")).groupBy("day", "value").agg(F.count("bad").alias("n"), F.count_if("bad").alias("bad")))
    days = sums.where("value is null")
    order = Window.orderBy("day")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    # one row for each day
    rates = days.select(
        "day",
        F.row_number().over(order).alias("place"),
        F.count("*").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("last"),
        ((F.coalesce(F.sum("bad").over(before), F.lit(0)) + 0.5) / (F.coalesce(F.sum("n").over(before), F.lit(0)) + 1.0)).alias("rate"),
    )
    placed = sums.where("value is not null").join(F.broadcast(rates.select("day", "place", "last")), "day")
    value = Window.partitionBy("value").orderBy("place")
    so_far = value.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = placed.select(
        "value",
        F.sum("n").over(so_far).alias("n"),
        F.sum("bad").over(so_far).alias("bad"),
        # a sum holds from the next day to the day of the next sum
        (F.col("place") + 1).alias("start"),
        F.coalesce(F.lead("place").over(value), F.col("last")).alias("end"),
    )
    spread = known.where("start <= end").select("value", "n", "bad", F.explode(F.sequence("start", "end")).alias("place"))
    weight = F.log((F.col("bad") + 1) / (F.col("n") * F.col("rate") + 1))
    entries = spread.join(F.broadcast(rates), "place").groupBy("place").agg(F.map_from_entries(F.collect_list(F.struct("value", weight))).alias("known"))
    weights = F.transform(F.sequence(F.lit(0), F.lit(sum(TRAITS) + len(TRAITS) - 1)), lambda v: F.coalesce(F.try_element_at("known", v), F.lit(0.0)))
    return rates.join(entries, "place", "left").select("day", "place", "rate", weights.alias("weights"))


def score_days(transfers: DataFrame, first_days: int = 7) -> DataFrame:
    """Transfers after the first ``first_days`` days that occur, with ``day`` and ``score``, from 0 to 1."""
    # a row for each day, with a few thousand weights
    models = F.broadcast(stored(daily_models(transfers).where(F.col("place") > first_days).drop("place")))
    rows = transfers.where(F.col("Timestamp").isNotNull()).withColumn("day", utc_date("Timestamp"))
    total = F.aggregate(_features(), F.log(F.col("rate") / (1 - F.col("rate"))), lambda sum_, value: sum_ + F.get("weights", value))
    return rows.join(models, "day").select("day", (1 / (1 + F.exp(-total))).alias("score"), *TYPED_FIELDS)


def alert_queue(transfers: DataFrame, first_days: int = 7, one_in: int = 50) -> DataFrame:
    """Each day's highest scores, one row in ``one_in`` rounded up, with their ``rank`` from 1.

    The score of a row comes from the labels of earlier days only. Rows without a time are left out.

    No day is sorted as a whole. The rows of each score are counted first, which gives
    every group of equal scores its first rank.
    """
    scored = score_days(transfers, first_days).withColumn("slice", F.pmod(F.xxhash64(*TYPED_FIELDS), F.lit(SLICES)))
    groups = scored.groupBy("day", "score", "slice").agg(F.count("*").alias("n"))
    falling = Window.partitionBy("day").orderBy(F.desc("score"), "slice").rowsBetween(Window.unboundedPreceding, -1)
    ahead = groups.select("day", "score", "slice", F.coalesce(F.sum("n").over(falling), F.lit(0)).alias("ahead"), F.ceil(F.sum("n").over(Window.partitionBy("day")) / one_in).alias("places"))
    first = stored(ahead.where("ahead < places"))
    within = Window.partitionBy("day", "score", "slice").orderBy(*TYPED_FIELDS)
    ranked = scored.join(first, ["day", "score", "slice"]).withColumn("rank", (F.col("ahead") + F.row_number().over(within)).cast("int"))
    return ranked.where(F.col("rank") <= F.col("places")).select("day", "rank", "score", *TYPED_FIELDS)
