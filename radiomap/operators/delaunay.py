"""The Delaunay triangle around a point, found without triangulating anything else.

Lift every cell to its squared distance from the point. Of all triangles of cells that hold the point, the Delaunay
triangle is the one whose lifted plane is lowest there. This is a linear programme with three unknown weights: a cell below
the plane (inside the triangle's circle) takes the place of a corner until there is none. Any part of the cells can
improve a triangle, so tasks work on their own cells.
"""

from __future__ import annotations

import numpy as np

#: A triangle's corners as ``x0, y0, x1, y1, x2, y2``.
Triangle = tuple[float, ...]


def lifted(point: tuple[float, float], x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared distances from the point; a tiny term of the cell's own decides between cells on one circle, alike in every run."""
    own = (0.7548776662466927 * x + 0.5698402909980532 * y) % 1
    return (x - point[0]) ** 2 + (y - point[1]) ** 2 + 1e-6 * own**2


def corner_matrix(point: tuple[float, float], triangle: Triangle) -> np.ndarray:
    x, y = np.array(triangle).reshape(3, 2).T
    return np.array([np.ones(3), x - point[0], y - point[1]])


def weights(point: tuple[float, float], triangle: Triangle) -> np.ndarray:
    """The share of each corner in the point; all are positive inside the triangle."""
    return np.linalg.solve(corner_matrix(point, triangle), [1.0, 0.0, 0.0])


def plane(point: tuple[float, float], triangle: Triangle) -> np.ndarray:
    """The lifted plane: its height at the point, and its slopes."""
    x, y = np.array(triangle).reshape(3, 2).T
    return np.linalg.solve(corner_matrix(point, triangle).T, lifted(point, x, y))


def first_triangle(point: tuple[float, float], hull: list[tuple[float, float]]) -> Triangle:
    """The triangle that holds the point when the hull is cut into a fan from its first corner."""
    fan = [(*hull[0], *hull[k], *hull[k + 1]) for k in range(1, len(hull) - 1)]
    return max(fan, key=lambda triangle: weights(point, triangle).min())


def tightened(point: tuple[float, float], triangle: Triangle, x: np.ndarray, y: np.ndarray) -> Triangle:
    """The Delaunay triangle that holds the point, of the given triangle's corners and the cells ``x, y``."""
    heights = lifted(point, x, y)
    while len(x):
        height, slope_x, slope_y = plane(point, triangle)
        above = heights - (height + slope_x * (x - point[0]) + slope_y * (y - point[1]))
        lowest = int(np.argmin(above))
        entering = float(x[lowest]), float(y[lowest])
        corners = [triangle[k : k + 2] for k in (0, 2, 4)]
        rounding = 1e-11 * (1 + np.square(corner_matrix(point, triangle)).max())
        if above[lowest] >= -rounding or entering in corners:
            break
        # The corner whose weight is used up first leaves, so the point stays inside.
        shares = np.linalg.solve(corner_matrix(point, triangle), [1.0, entering[0] - point[0], entering[1] - point[1]])
        steps = [max(w, 0.0) / s if s > 1e-12 else np.inf for w, s in zip(weights(point, triangle), shares)]
        corners[int(np.argmin(steps))] = entering
        triangle = tuple(v for corner in corners for v in corner)
    return triangle
