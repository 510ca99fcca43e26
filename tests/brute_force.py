"""Brute-force Python reference implementations of the library's Spark computations."""

import bisect
import datetime as dt
import ipaddress
import json
import re
from collections import Counter, defaultdict

_TIME_PATTERN = re.compile(
    r"(\d\d)/(\w{3})/(\d{4}):(\d\d):(\d\d):(\d\d) ([+-])(\d\d)([0-5]\d)", re.ASCII
)
_MONTHS = "jan feb mar apr may jun jul aug sep oct nov dec".split()


def parse_epoch_second(text):
    match = _TIME_PATTERN.fullmatch(text or "")
    if not match:
        return None
    day, month, year, *time_parts, sign, hours, minutes = match.groups()
    offset = dt.timedelta(hours=int(hours), minutes=int(minutes))
    try:
        date = int(year), _MONTHS.index(month.lower()) + 1, int(day)
        zone = dt.timezone(-offset if sign == "-" else offset)
        time = dt.datetime(*date, *map(int, time_parts), tzinfo=zone)
    except ValueError:
        return None
    return int(time.timestamp()) if offset <= dt.timedelta(hours=18) else None


def parse_ip_address(text):
    if text is None or not re.fullmatch(r"[0-9A-Fa-f:.]+", text):
        return None
    head, colon, tail = text.rpartition(":")
    if re.fullmatch(r"\d{1,3}(\.\d{1,3}){3}", tail):
        tail = ".".join(str(int(octet)) for octet in tail.split("."))
    try:
        address = ipaddress.ip_address(head + colon + tail)
    except ValueError:
        return None
    return getattr(address, "ipv4_mapped", None) or address


def lookup_network(text, networks: dict):
    address = parse_ip_address(text)
    blocks = {ipaddress.ip_network(cidr): cidr for cidr in networks}
    matches = [block for block in blocks if address is not None and address in block]
    if not matches:
        return None, "Unknown"
    cidr = blocks[max(matches, key=lambda block: block.prefixlen)]
    return cidr, networks[cidr]


def _reject_json_constant(constant):
    raise ValueError(constant)


def parse_json_objects(text, first_value_only=False):
    """Parse a JSON object or array of objects into a list, or return None for invalid input."""
    text = text.strip(" \t\r\n")
    if not text:
        return []
    try:
        value, end = json.JSONDecoder(parse_constant=_reject_json_constant).raw_decode(
            text
        )
    except ValueError:
        return None
    objects = value if isinstance(value, list) else [value]
    is_complete = first_value_only or end == len(text)
    return (
        objects
        if is_complete and all(isinstance(item, dict) for item in objects)
        else None
    )


def find_components(edges):
    neighbours = defaultdict(set)
    for source, target in edges:
        neighbours[source].add(target)
        neighbours[target].add(source)
    components, unvisited = set(), set(neighbours)
    while unvisited:
        members, frontier = set(), {unvisited.pop()}
        while frontier:
            members |= frontier
            frontier = (
                set().union(*(neighbours[vertex] for vertex in frontier)) - members
            )
        unvisited -= members
        components.add(frozenset(members))
    return components


def page_rank(edges, iterations=20):
    nodes = {node for edge in edges for node in edge}
    out_degree = Counter(source for source, _ in edges)
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(
            score for node, score in scores.items() if node not in out_degree
        )
        contributions = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for source, target in edges:
            contributions[target] += scores[source] / out_degree[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return scores


def rate_limited_seconds(seconds, capacity=60, cost=6):
    rejected = []
    tokens = capacity
    previous = min(seconds)
    for second in sorted(seconds):
        tokens = min(capacity, tokens + second - previous)
        previous = second
        if tokens >= cost:
            tokens -= cost
        else:
            rejected.append(second)
    return rejected


def filter_valid_time(log_rows):
    """Return the log rows with a parseable timestamp, adding the epoch time as ``second``."""
    rows = ({**row, "second": parse_epoch_second(row["time_text"])} for row in log_rows)
    return [row for row in rows if row["second"] is not None]


def filter_valid_ip_and_time(log_rows):
    """Return the rows from `filter_valid_time` that have a non-null ``ip``."""
    return [row for row in filter_valid_time(log_rows) if row["ip"] is not None]


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def roc_area(positives, negatives):
    """Return the fraction of pairs where the positive outscores the negative; ties count half."""
    ordered = sorted(negatives)
    wins = sum(
        bisect.bisect_left(ordered, s) + bisect.bisect_right(ordered, s)
        for s in positives
    )
    return wins / 2 / (len(positives) * len(negatives))
