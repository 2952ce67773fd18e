"""Column expressions built from Spark's own functions (no Python UDFs)."""

from adpulse.functions.text import is_blank, not_blank, split_ascii_whitespace
from adpulse.functions.numbers import java_double, java_int
from adpulse.functions.geohash import with_geohash

__all__ = ["is_blank", "not_blank", "split_ascii_whitespace", "java_double", "java_int", "with_geohash"]
