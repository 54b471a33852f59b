"""Measure label leakage from cleartext fields.

Masking hides addresses and ports only. A model can still read the server name (SNI) and the client's TLS fingerprint
in a ClientHello, and hostnames in DNS queries unless those are filtered out. It then overfits to the capture setup
instead of learning the application. Hostnames are case-insensitive, so ASCII letters are lowercased.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, countDistinct

from tapweave.functions import optimizer_barrier, tls
from tapweave.functions.addresses import endpoint_address
from tapweave.operators import dns
from tapweave.operators.byte_streams import extract_client_hellos
from tapweave.operators.connections import capture_keys
from tapweave.operators.decode import decode
from tapweave.operators.labels import Classes
from tapweave.settings import DEFAULTS, Settings


def _count_names_by_class(
    packets: DataFrame, names: str, classes: Classes
) -> DataFrame:
    """Count packets and flows per label and name. ``class_share`` is the label's share of the flows with that name."""
    packet_names = packets.selectExpr(
        *capture_keys(packets), "idx", f"explode_outer({names}) AS name"
    ).distinct()
    flow_counts = (
        packet_names.filter("name IS NOT NULL")
        .groupBy(*capture_keys(packets), "name")
        .count()
    )
    return (
        classes.label(flow_counts)
        .groupBy("label", "name")
        .agg(F.sum("count").alias("num_packets"), count("*").alias("num_flows"))
        .selectExpr(
            "*", "num_flows / sum(num_flows) OVER (PARTITION BY name) AS class_share"
        )
    )


def server_names(
    packets: DataFrame, classes: Classes, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count ClientHello server names (SNI) by label, including ClientHellos that span multiple segments."""
    return _count_names_by_class(
        extract_client_hellos(decode(packets, settings)),
        tls.server_names("hello"),
        classes,
    )


def dns_names(
    packets: DataFrame, classes: Classes, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count DNS query names by label."""
    return _count_names_by_class(
        dns.messages(decode(packets, settings)).filter("NOT is_response"),
        "questions",
        classes,
    )


def client_fingerprints(
    packets: DataFrame, classes: Classes, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count ClientHellos and distinct clients per label and TLS fingerprint.

    ``class_share`` is the label's share of the ClientHellos with that fingerprint. Unlabelled paths and malformed
    ClientHellos are excluded.
    """
    hellos = classes.label(extract_client_hellos(decode(packets, settings))).filter(
        "label IS NOT NULL"
    )
    client = endpoint_address("src_endpoint")
    return (
        hellos.selectExpr(
            "label",
            optimizer_barrier(
                {"client": client, "fingerprint": tls.client_fingerprint("hello")}
            ),
        )
        .filter("fingerprint IS NOT NULL")
        .groupBy("label", "fingerprint")
        .agg(
            count("*").alias("num_hellos"), countDistinct("client").alias("num_clients")
        )
        .selectExpr(
            "*",
            "num_hellos / sum(num_hellos) OVER (PARTITION BY fingerprint) AS class_share",
        )
    )
