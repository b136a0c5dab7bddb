"""Match connections against known bad addresses, address ranges, domains and file digests.

Every kind of match is an equality join: an address is cut to each prefix length that the list
holds, and a host to each of its parent domains.
"""

from __future__ import annotations

import ipaddress

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from capturelake.operators.connections import DIRECTION, connections
from capturelake.operators.http import http_messages, http_transactions, recovered_files


def _bits(value: str | None) -> str | None:
    """'4' or '6' and the leading bits that an address or ``address/n`` fixes; None if unreadable."""
    address, slash, size = (value or "").partition("/")
    if "%" in address or slash and not (size.isascii() and size.isdigit()):
        return None
    try:
        network = ipaddress.ip_network(value, strict=False)
    except ValueError:
        return None
    return str(network.version) + f"{int(network.network_address):0{network.max_prefixlen}b}"[:network.prefixlen]


@F.pandas_udf(StringType())
def network_bits(values: pd.Series) -> pd.Series:
    return values.map(_bits)


def _plain(value: Column) -> Column:
    """Without surrounding white space, A-Z as a-z."""
    return F.translate(F.regexp_replace(value, r"^\s+|\s+\z", ""), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _domain(host: Column) -> Column:
    """A host name without its port and final dot."""
    return F.regexp_replace(F.regexp_replace(_plain(host), r":[0-9]*\z", ""), r"\.\z", "")


def indicator_matches(headers: DataFrame, indicators: DataFrame) -> DataFrame:
    """One row per connection and indicator that matches its addresses, a requested host or a carried file.

    Unreadable, empty and null values and unknown kinds match nothing.
    """
    listed = indicators.select("indicator_id", "kind", _plain(F.col("value")).alias("value")).where("value != ''")
    key = list(DIRECTION)

    networks = listed.where("kind = 'ip'").select("indicator_id", network_bits("value").alias("network")).where("network is not null")
    ends = connections(headers).select(*key, F.explode(F.array_distinct(F.array("src_ip", "dst_ip"))).alias("ip"))
    addresses = ends.select("ip").distinct().withColumn("bits", network_bits("ip")).withColumn("version", F.substring("bits", 1, 1))
    # At most 33 lengths of IPv4 prefixes and 129 of IPv6 ones.
    lengths = networks.select(F.substring("network", 1, 1).alias("version"), F.length("network").alias("size")).distinct()
    inside = (addresses.join(F.broadcast(lengths), "version")
              .select("ip", F.expr("substring(bits, 1, size)").alias("network")).join(networks, "network"))
    by_address = ends.join(inside, "ip").select(*key, "indicator_id", F.lit("ip").alias("kind"))

    messages = http_messages(headers)
    asked = http_transactions(headers, messages).select(*key, _domain(F.col("host")).alias("host")).where("host != ''").distinct()
    labels = F.split("host", r"\.")
    parents = asked.select("host").distinct().select("host", F.explode(F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))).alias("domain"))
    domains = listed.where("kind = 'host'").select("indicator_id", _domain(F.col("value")).alias("domain")).where("domain != ''")
    by_host = asked.join(parents.join(domains, "domain"), "host").select(*key, "indicator_id", F.lit("host").alias("kind"))

    digests = listed.where("kind = 'md5'").select("indicator_id", F.col("value").alias("md5"))
    by_file = recovered_files(headers, messages).select(*key, "md5").join(digests, "md5").select(*key, "indicator_id", F.lit("md5").alias("kind"))
    return by_address.unionByName(by_host).unionByName(by_file).distinct()
