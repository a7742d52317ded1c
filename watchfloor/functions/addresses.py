"""Column expressions for parsing IPv4 and IPv6 addresses and deriving their subnets."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IPV4 = rf"{_OCTET}(?:\.{_OCTET}){{3}}"
_HEXTET = "[0-9A-Fa-f]{1,4}"
_OPTIONAL_HEXTETS = f"(?:{_HEXTET}(?::{_HEXTET}){{0,6}})?"
_IPV6 = rf"\A(?:{_HEXTET}(?::{_HEXTET}){{7}}|(?!(?::*+[^:]++){{8}}){_OPTIONAL_HEXTETS}::{_OPTIONAL_HEXTETS})\z"
# The first six hextets of an IPv4-mapped IPv6 address.
_IPV4_MAPPED = [0, 0, 0, 0, 0, 0xFFFF]


def parse_ip_address(text: Column) -> Column:
    """Parse an IP address into eight 16-bit hextets (RFC 4291), or null if invalid. IPv4 is mapped to IPv6."""
    ipv6_text = F.regexp_replace(text, rf"\A{_IPV4}\z", "::ffff:$0")
    ipv4_suffix = F.regexp_extract(ipv6_text, rf":({_IPV4})\z", 1)
    octets = (
        F.split_part(ipv4_suffix, F.lit("."), F.lit(index)).try_cast("int")
        for index in range(1, 5)
    )
    hex_suffix = F.format_string("%02x%02x:%02x%02x", *octets)
    normalized = F.when(ipv4_suffix == "", ipv6_text).otherwise(
        F.regexp_replace(ipv6_text, r"(?<=:)[^:]++\z", hex_suffix)
    )

    def parse_hextets(part: Column) -> Column:
        hex_strings = F.regexp_extract_all(part, F.lit(_HEXTET), 0)
        return F.transform(
            hex_strings, lambda hextet: F.conv(hextet, 16, 10).cast("int")
        )

    def expand_ipv6(address: Column) -> Column:
        head, tail = (
            parse_hextets(F.split_part(address, F.lit("::"), F.lit(index)))
            for index in (1, 2)
        )
        zeros = F.array_repeat(F.lit(0), 8 - F.size(head) - F.size(tail))
        return F.when(address.rlike(_IPV6), F.concat(head, zeros, tail))

    return F.transform(F.array(normalized), expand_ipv6)[0]


def get_subnet(hextets: Column) -> Column:
    """Return the CIDR subnet of a parsed address: /24 for IPv4, otherwise /64 in RFC 5952 format."""
    octets = F.shiftright(hextets[6], 8), hextets[6] % 256, F.shiftright(hextets[7], 8)
    # The trailing zeros of a /64 are always its longest zero run, so they are the ones compressed to "::".
    prefix = F.regexp_replace(
        F.format_string("%x:%x:%x:%x", *(hextets[n] for n in range(4))),
        r"(\A0|:0)+\z",
        "",
    )
    is_ipv4 = F.slice(hextets, 1, 6) == F.lit(_IPV4_MAPPED)
    return F.when(is_ipv4, F.format_string("%d.%d.%d.0/24", *octets)).otherwise(
        F.concat(prefix, F.lit("::/64"))
    )
