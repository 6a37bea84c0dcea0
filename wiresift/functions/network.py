"""SQL expressions for IP addresses, ports and protocols."""

from wiresift.functions.expressions import literal

# IP protocol numbers, keyed by the names used in sensor logs.
PROTOCOL_NUMBERS = {"ICMP": 1, "TCP": 6, "UDP": 17, "IPv6-ICMP": 58}
TCP = PROTOCOL_NUMBERS["TCP"]
UDP = PROTOCOL_NUMBERS["UDP"]

# Well-known service ports: SSH, Telnet, SMTP, DNS, HTTP, POP3, IMAP and HTTPS.
SERVER_PORTS = (22, 23, 25, 53, 80, 110, 143, 443)
FIRST_REGISTERED_PORT = 1024
FIRST_EPHEMERAL_PORT = 49152

# Matches the RFC 1918 private ranges. Only the first two of the four octets are checked.
PRIVATE_ADDRESS_PATTERN = (
    r"^(0*10\.[0-9]+|0*172\.0*(1[6-9]|2[0-9]|3[01])|0*192\.0*168)\.[^.]*\.[^.]*\z"
)

# True if the source endpoint sorts before or equals the destination. Null ports are treated as 0.
IS_CANONICAL_ORDER = "(src_ip < dst_ip OR src_ip = dst_ip AND coalesce(src_port, 0) <= coalesce(dst_port, 0))"

# Endpoints in canonical order, for use as direction-independent join or grouping keys.
ENDPOINT_PAIR = {
    "low_ip": f"if({IS_CANONICAL_ORDER}, src_ip, dst_ip)",
    "low_port": f"coalesce(if({IS_CANONICAL_ORDER}, src_port, dst_port), 0)",
    "high_ip": f"if({IS_CANONICAL_ORDER}, dst_ip, src_ip)",
    "high_port": f"coalesce(if({IS_CANONICAL_ORDER}, dst_port, src_port), 0)",
}
HAS_ENDPOINTS = "src_ip IS NOT NULL AND dst_ip IS NOT NULL AND protocol IS NOT NULL"


def protocol_number(name: str) -> str:
    """Map a logged protocol name to its number, or null if unknown."""
    return f"try_element_at({literal(PROTOCOL_NUMBERS)}, {name})"


def is_private(address: str) -> str:
    return f"coalesce({address} RLIKE r'{PRIVATE_ADDRESS_PATTERN}', false)"


def port_category(port: str) -> str:
    """Classify a port by IANA range. A null port is treated as 0."""
    return (
        f"CASE WHEN {port} >= {FIRST_EPHEMERAL_PORT} THEN 'ephemeral' "
        f"WHEN {port} >= {FIRST_REGISTERED_PORT} THEN 'registered' ELSE 'well_known' END"
    )


def address_digest(address: str) -> str:
    """Hash an address to [0, 1]: the sum of the first 8 hex digits of its MD5, divided by the maximum sum."""
    hash_prefix = (
        f"if({address} != '', bigint(conv(left(md5({address}), 8), 16, 10)), 0)"
    )
    return f"({' + '.join(f'(shiftright({hash_prefix}, {shift}) & 15)' for shift in range(0, 32, 4))}) / 120"


# Features that describe host and port types, so they generalize across networks.
ADDRESS_FEATURES = {
    "src_is_private": f"int({is_private('src_ip')})",
    "dst_is_private": f"int({is_private('dst_ip')})",
    "both_private": f"int({is_private('src_ip')} AND {is_private('dst_ip')})",
    "src_port_category": port_category("src_port"),
    "dst_port_category": port_category("dst_port"),
    "src_ip_entropy": address_digest("src_ip"),
    "dst_ip_entropy": address_digest("dst_ip"),
}
