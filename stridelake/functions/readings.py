"""Domain constants and expressions for interpreting feed values."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

AXES = ("x", "y", "z")
SATURATION_G = 8

# Step trainers send -1 and 8190 as error codes; a distance below 150 mm indicates a step.
MAX_DISTANCE_MM = 8189
STEP_DISTANCE_MM = 150

# An inactivity gap longer than this ends an exercise session.
SESSION_GAP_MS = 60_000


def has_research_consent() -> Column:
    """Check whether a customer row has research consent. Any non-null date counts, including 0."""
    return F.isnotnull("sharewithresearchasofdate")


def is_finite(value: Column | str) -> Column:
    """Check that a float is neither infinite nor NaN (which Spark orders above infinity). Null input returns null."""
    return F.abs(value) < math.inf


def has_finite_axes() -> Column:
    """Check whether all three axes of an accelerometer reading are finite."""
    return is_finite("x") & is_finite("y") & is_finite("z")


def magnitude() -> Column:
    """Compute the Euclidean norm of a reading's acceleration in double precision."""
    x, y, z = (F.col(axis).cast("double") for axis in AXES)
    return F.sqrt(x * x + y * y + z * z)


def has_valid_distance() -> Column:
    """Check whether a step trainer reading contains a measurement rather than an error code."""
    return F.col("distancefromobject").between(0, MAX_DISTANCE_MM)
