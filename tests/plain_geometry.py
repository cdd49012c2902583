"""Simple, unoptimised reference implementations of the geometry algorithms, used in tests."""

import math

import numpy as np


def mean_distance(points: np.ndarray, centre) -> float:
    return float(np.hypot(*(points - centre).T).mean())


def min_mean_distance(points: np.ndarray) -> float:
    """Approximate the minimum mean distance with a coarse-to-fine grid search starting from the best input point."""
    unique_points, counts = np.unique(points, axis=0, return_counts=True)
    grid = np.array([(x, y) for x in range(-5, 6) for y in range(-5, 6)]) / 5
    candidates = unique_points
    radius = np.ptp(points, axis=0).max()
    for _ in range(40):
        costs = (
            np.linalg.norm(candidates[:, None] - unique_points, axis=2)
            @ counts
            / len(points)
        )
        candidates = candidates[costs.argmin()] + grid * radius
        radius = radius * 0.6
    return float(costs.min())


def haversine_metres(point_a, point_b) -> float:
    (lon_a, lat_a), (lon_b, lat_b) = point_a, point_b
    sin_half_dlon = math.sin(math.radians(lon_b - lon_a) / 2)
    sin_half_dlat = math.sin(math.radians(lat_b - lat_a) / 2)
    cos_lat_product = math.cos(math.radians(lat_a)) * math.cos(math.radians(lat_b))
    return (
        2
        * 6_371_000
        * math.asin(
            min(1.0, math.sqrt(sin_half_dlat**2 + cos_lat_product * sin_half_dlon**2))
        )
    )


def flood_fill_regions(cells: set[tuple[int, int]]) -> list[set[tuple[int, int]]]:
    regions, unvisited = [], set(cells)
    while unvisited:
        region, frontier = set(), {unvisited.pop()}
        while frontier:
            region |= frontier
            frontier = {
                (x + dx, y + dy)
                for x, y in frontier
                for dx in (-1, 0, 1)
                for dy in (-1, 0, 1)
            } & unvisited
            unvisited -= frontier
        regions.append(region)
    return regions
