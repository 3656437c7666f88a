"""Conversions between numeric and dotted-decimal IPv4 addresses."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    lit,
    shiftleft,
    shiftright,
    split,
    trim,
    when,
)

ADDRESS_BITS = 32
MAX_ADDRESS = 2**ADDRESS_BITS - 1

_ADDRESS_PATTERN = r"\A[0-9]++(?:\.[0-9]++){0,3}\z"
_OCTET_SHIFTS = (24, 16, 8, 0)


def ip_number(ip: Column) -> Column:
    """Convert a dotted-decimal address to an integer. Return null for other input, such as IPv6, ip:port or a list.

    Missing octets default to zero and octets wrap at 256, so '1.2' is 1.2.0.0 and '256.0.0.1' is 0.0.0.1.
    """
    trimmed = trim(ip)
    octets = split(
        when(trimmed.rlike(_ADDRESS_PATTERN), concat(trimmed, lit(".0.0.0"))), r"\."
    )
    return sum(
        shiftleft((octets[i].try_cast("int") % 256).cast("long"), shift)
        for i, shift in enumerate(_OCTET_SHIFTS)
    )


def format_ipv4(ip_int: Column) -> Column:
    """Format the low 32 bits of `ip_int` as a dotted-decimal address."""
    octets = [
        shiftright(ip_int, shift).bitwiseAND(255).cast("string")
        for shift in _OCTET_SHIFTS
    ]
    return when(ip_int.isNotNull(), concat_ws(".", *octets))


def format_network(ip_int: Column) -> Column:
    """Return the /24 network of a numeric address in CIDR notation, e.g. '10.4.7.0/24'."""
    return concat(format_ipv4(ip_int.bitwiseAND(~255)), lit("/24"))
