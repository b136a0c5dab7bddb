"""Hosts that behave like malware, found in connection events: regular call-backs and scans.

Both reports first shrink a busy channel to a few rows (distinct times, or one row per time slot)
where the events are read, and order what is left in bounded blocks of time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from capturelake.operators.gaps import previous_value, running_sum

CHANNEL = ("src_ip", "dst_ip", "dst_port", "protocol")

#: Times are ordered in blocks of 2**36 ns (69 s), intervals in blocks of 2**20 ns.
TIME_BLOCK_BITS, INTERVAL_BLOCK_BITS = 36, 20
#: Stands for a missing port in joins, outside the range of ports.
_NO_PORT = 1 << 40


def beacons(events: DataFrame, min_contacts: int = 10, min_regularity: float = 0.8) -> DataFrame:
    """Channels (source, destination, port, protocol) contacted at near-regular intervals.

    Events at one time are one contact.  ``interval_ns`` is the lower median of the times between
    contacts, ``regularity`` the share of them within a tenth of it.  A channel with a single contact
    has no interval and is never reported.
    """
    keys = list(CHANNEL)
    contacts = (events.withColumn("dst_port", F.coalesce(F.col("dst_port").cast("bigint"), F.lit(_NO_PORT)))
                .select(*keys, "ts_ns").distinct())
    spans = contacts.groupBy(*keys).agg(F.count("*").alias("n_contacts"), F.min("ts_ns").alias("first_ts_ns"),
                                        F.max("ts_ns").alias("last_ts_ns")).where(F.col("n_contacts") >= max(min_contacts, 2))
    asked = contacts.join(spans.select(*keys), keys, "left_semi").withColumn("block", F.shiftright("ts_ns", TIME_BLOCK_BITS))
    gaps = (previous_value(asked, keys, ["ts_ns"], "block", "ts_ns", "before").where("before is not null")
            .groupBy(*keys, (F.col("ts_ns") - F.col("before")).alias("gap")).agg(F.count("*").alias("n")))
    # The gaps of a channel add up to the time it spans, so even a busy one has few blocks of gaps.
    ranked = running_sum(gaps.withColumn("block", F.shiftright("gap", INTERVAL_BLOCK_BITS)), keys, ["gap"], "block", "n", "up_to")
    medians = (ranked.join(spans, keys).where(F.col("up_to") * 2 >= F.col("n_contacts") - 1)
               .groupBy(*keys, "n_contacts", "first_ts_ns", "last_ts_ns").agg(F.min("gap").alias("interval_ns")))
    near = F.abs(F.col("gap") - F.col("interval_ns")) * 10 <= F.col("interval_ns")
    found = (gaps.join(medians, keys).groupBy(*medians.columns).agg(F.sum(F.when(near, F.col("n")).otherwise(0)).alias("near"))
             .withColumn("regularity", F.col("near") / (F.col("n_contacts") - 1)).where(F.col("regularity") >= min_regularity))
    return found.select("src_ip", "dst_ip", F.when(F.col("dst_port") != _NO_PORT, F.col("dst_port")).cast("int").alias("dst_port"),
                        "protocol", "n_contacts", "first_ts_ns", "last_ts_ns", "interval_ns", "regularity")


def scans(events: DataFrame, window_ns: int = 600 * 1_000_000_000, min_targets: int = 50) -> DataFrame:
    """Sources that contact many targets (address, port, protocol) within some window of time.

    A window begins at any event of the source.  One at time ``s`` holds a target if the target has
    an event in ``[s, s + window_ns)``, so each event opens a stretch of starts that ends with it.
    Counting the open stretches along time gives every window's number of targets at once.
    """
    target = ["src_ip", "dst_ip", "dst_port", "protocol"]
    # Events of a target in one slot are less than a window apart, so their stretches are one.
    slots = events.groupBy(*target, (F.col("ts_ns") - F.pmod("ts_ns", F.lit(window_ns))).alias("slot")).agg(
        F.min("ts_ns").alias("first"), F.max("ts_ns").alias("last"))
    before = F.lag("last").over(Window.partitionBy(*target).orderBy("slot"))
    stretches = slots.withColumn("opened", F.greatest(F.col("first") - window_ns, before) + 1)
    steps = (stretches.select("src_ip", F.explode(F.array(F.struct(F.col("opened").alias("at"), F.lit(1).alias("step")),
                                                          F.struct((F.col("last") + 1).alias("at"), F.lit(-1).alias("step")))).alias("s"))
             .groupBy("src_ip", "s.at").agg(F.sum("s.step").alias("step")).where("step != 0")
             .withColumn("block", F.shiftright("at", TIME_BLOCK_BITS)))
    counted = running_sum(steps, ["src_ip"], ["at"], "block", "step", "n_targets")
    best = (counted.groupBy("src_ip").agg(F.max(F.struct("n_targets", (-F.col("at")).alias("at"))).alias("best"))
            .select("src_ip", F.col("best.n_targets").alias("n_targets"), (-F.col("best.at")).alias("since"))
            .where(F.col("n_targets") >= min_targets))
    # The count falls only after an event, so the best stretch of starts has an event in it.
    starts = events.join(best, "src_ip").where("ts_ns >= since").groupBy("src_ip", "n_targets").agg(F.min("ts_ns").alias("start_ns"))
    inside = events.join(starts, "src_ip").where((F.col("ts_ns") >= F.col("start_ns")) & (F.col("ts_ns") - F.col("start_ns") < window_ns))
    return inside.groupBy("src_ip", "start_ns", "n_targets").agg(
        F.count_distinct("dst_ip").alias("n_addresses"), F.count_distinct(F.struct("dst_port")).alias("n_ports"))
