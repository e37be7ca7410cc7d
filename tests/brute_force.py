"""Brute-force reference implementations used to verify the grid computations."""

import heapq
import math
from collections.abc import Callable, Hashable, Iterable
from functools import cache

GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"
WIDTH, HEIGHT = 360 / 2**15, 180 / 2**15


def geohash_at(x: int, y: int) -> str:
    """Return the geohash of the grid cell in column `x` and row `y`."""
    bits = "".join(x_bit + y_bit for x_bit, y_bit in zip(f"{x:015b}", f"{y:015b}"))
    return "".join(
        GEOHASH_ALPHABET[int(bits[start : start + 5], 2)] for start in range(0, 30, 5)
    )


@cache
def centre_of(geohash: str) -> tuple[float, float]:
    """Decode a geohash to the latitude and longitude of its centre by repeated bisection."""
    ranges = [[-180.0, 180.0], [-90.0, 90.0]]
    for index, bit in enumerate(
        "".join(f"{GEOHASH_ALPHABET.index(char):05b}" for char in geohash)
    ):
        bounds = ranges[index % 2]
        bounds[bit == "0"] = sum(bounds) / 2
    return sum(ranges[1]) / 2, sum(ranges[0]) / 2


def touch(a: str, b: str) -> bool:
    """Return whether two cells are identical or adjacent."""
    (lat_a, lon_a), (lat_b, lon_b) = centre_of(a), centre_of(b)
    return abs(lat_a - lat_b) <= HEIGHT and abs(lon_a - lon_b) <= WIDTH


def great_circle_metres(a: tuple[float, float], b: tuple[float, float]) -> float:
    """Return the haversine distance in metres between two (latitude, longitude) points."""
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a, *b))
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return (
        2
        * 6_371_000
        * math.asin(math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term))
    )


def find_components(
    nodes: Iterable[Hashable], get_neighbours: Callable[[Hashable], Iterable]
) -> list[set]:
    """Return the connected components of `nodes`, ignoring neighbours that are not in `nodes`."""
    unvisited, components = set(nodes), []
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            neighbours = unvisited.intersection(get_neighbours(node))
            unvisited -= neighbours
            component.extend(neighbours)
        components.append(set(component))
    return components


def find_shortest_path_costs(
    source: str, graph: dict[str, dict[str, float]], max_cost: float = math.inf
) -> dict:
    """Return shortest-path costs from `source`, up to `max_cost`, using Dijkstra's algorithm."""
    costs, queue = {}, [(0, source)]
    while queue:
        cost, node = heapq.heappop(queue)
        if node not in costs and cost <= max_cost:
            costs[node] = cost
            for neighbour, weight in graph[node].items():
                heapq.heappush(queue, (cost + weight, neighbour))
    return costs
