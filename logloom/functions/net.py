"""IPv4 address arithmetic as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four dot-separated groups of one to three ASCII digits, nothing around them.
IPV4_PATTERN = r"^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\z"


def ipv4_number(ip: Column) -> Column:
    """Fold a dotted IPv4 address into its unsigned number, big-endian.

    NULL unless the text is exactly four groups of 1-3 digits, each at most
    255 (leading zeros allowed).  No trimming is done.  One pattern test
    guards one split; the octets are then plain casts.
    """
    parts = F.split(ip, r"\.")
    octets = [F.get(parts, i).try_cast("bigint") for i in range(4)]
    in_range = octets[0] <= 255
    for o in octets[1:]:
        in_range = in_range & (o <= 255)
    number = (
        F.shiftleft(octets[0], 24)
        + F.shiftleft(octets[1], 16)
        + F.shiftleft(octets[2], 8)
        + octets[3]
    )
    return F.when(ip.rlike(IPV4_PATTERN), F.when(in_range, number))
